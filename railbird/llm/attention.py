"""A small causal self-attention model over subword ids, trained and applied with numpy.

One attention layer and one hidden layer predict the next id in two steps, its class and then its place within the
class, so that a token costs a few thousand operations and the probabilities of all ids still add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

SIDE = 64  #: classes, and ids in each
END = SIDE * SIDE - 1  #: the id that stands before a text and ends it
JOIN = END - 1  #: the id between two pieces of one word
WIDTH, HIDDEN, WINDOW = 32, 64, 32
SHAPES = {
    "embed": (SIDE * SIDE, WIDTH), "place": (WINDOW, WIDTH),
    "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH),
    "up": (WIDTH, HIDDEN), "up_bias": (HIDDEN,), "down": (HIDDEN, WIDTH),
    "class": (WIDTH, SIDE), "class_bias": (SIDE,), "member": (SIDE, WIDTH, SIDE), "member_bias": (SIDE, SIDE),
}


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(-1, keepdims=True)
    return logits


@dataclass
class AttentionModel:
    """Weights by name, and the windows it was trained for."""

    weights: dict[str, np.ndarray]
    window: int = WINDOW
    stride: int = 24

    def _forward(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = w["embed"][ids] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        scores = q @ k.transpose(0, 2, 1)
        scores *= np.float32(WIDTH**-0.5)
        scores += w["mask"]
        attend = _softmax(scores)
        mixed = attend @ v
        h = x + mixed @ w["mix"]
        z = np.maximum(h @ w["up"] + w["up_bias"], 0)
        return {"x": x, "q": q, "k": k, "v": v, "attend": attend, "mixed": mixed, "h": h, "z": z, "out": h + z @ w["down"]}

    def log_probabilities(self, ids: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural logarithms for the ``scored`` places of the windows ``ids``, in reading order."""
        w, size = self.weights, self.window
        x = w["embed"][ids.ravel()].reshape(-1, size, WIDTH)
        x += w["place"]
        flat = x.reshape(-1, WIDTH)
        q, k, v = (np.dot(flat, w[name]).reshape(x.shape) for name in ("query", "key", "value"))
        attend = _quick_exp(np.matmul(q, k.transpose(0, 2, 1)) * np.float32(WIDTH**-0.5))
        attend *= w["seen"]
        mixed = np.matmul(attend, v)
        mixed /= np.dot(attend.reshape(-1, size), np.ones(size, np.float32)).reshape(-1, size, 1)
        chosen, wanted = scored.ravel(), targets[scored]
        h = flat[chosen] + np.dot(mixed.reshape(-1, WIDTH)[chosen], w["mix"])
        z = np.dot(h, w["up"])
        z += w["up_bias"]
        h += np.dot(np.maximum(z, 0, out=z), w["down"])
        classes = (wanted // SIDE).astype(np.uint8)
        order = np.argsort(classes, kind="stable")
        h, classes, wanted = h[order], classes[order], wanted[order]
        edges = np.searchsorted(classes, np.arange(SIDE + 1)).tolist()
        members = np.empty((len(h), SIDE), np.float32)
        for c in range(SIDE):
            part = members[edges[c] : edges[c + 1]]
            np.dot(h[edges[c] : edges[c + 1]], w["member"][c], out=part)
            part += w["member_bias"][c]
        result = np.empty(len(h), np.float32)
        result[order] = _log_share(np.dot(h, w["class"]) + w["class_bias"], classes) + _log_share(members, wanted % SIDE)
        return result

    def score(self, ids: np.ndarray, bounds: np.ndarray, batch: int = 512) -> np.ndarray:
        """The log10 probability of each text ``ids[bounds[i]:bounds[i + 1]]`` followed by its end.

        Texts longer than a window are read in overlapping ones.  A later window scores only the ids after its
        overlap, which is their context, so every id is scored once.
        """
        sizes = np.diff(bounds) + 1
        starts = np.cumsum(sizes) - sizes
        line = np.full(int(sizes.sum()) + 1 + self.window, END, np.int64)  # each text after its leading end id
        line[np.arange(len(ids)) + np.repeat(np.arange(1, len(sizes) + 1), np.diff(bounds))] = ids
        counts = 1 + np.maximum(0, -(-(sizes - self.window) // self.stride))
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        total, places = np.zeros(len(sizes)), np.arange(self.window)
        for at in range(0, len(text), batch):
            own, n = text[at : at + batch], nth[at : at + batch]
            inside = n[:, None] * self.stride + places
            read = starts[own][:, None] + inside
            scored = (inside < sizes[own][:, None]) & ((n == 0)[:, None] | (places >= self.window - self.stride))
            found = self.log_probabilities(line[read], line[read + 1], scored)
            total += np.bincount(np.repeat(own, scored.sum(1)), found, len(total))
        return total / np.log(10)


def _quick_exp(values: np.ndarray) -> np.ndarray:
    """e to the power of ``values`` within 4 per cent, by writing them into the exponent bits of floats.

    Shares of a sum of such numbers are exact probabilities: they are positive and add up to one.
    """
    np.clip(values, -60, 60, out=values)
    values *= np.float32((1 << 23) / np.log(2))
    values += np.float32((127 << 23) - 366393)
    return values.astype(np.int32).view(np.float32)


def _log_share(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    parts = _quick_exp(logits)
    return np.log(parts[np.arange(len(parts)), picked] / np.dot(parts, np.ones(parts.shape[1], np.float32)))


def _named(vector: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of a vector of all weights by name, as views of it."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()]).tolist()
    return {name: vector[end - np.prod(shape) : end].reshape(shape) for (name, shape), end in zip(SHAPES.items(), ends, strict=True)}


def first_state(counts: np.ndarray) -> np.ndarray:
    """Where training starts: weights, and the running means of their slopes and of the squares of these, as rows.

    ``counts`` says how often each id occurs.
    """
    state = np.zeros((3, sum(np.prod(shape) for shape in SHAPES.values())), np.float32)
    w, draw = _named(state[0]), np.random.default_rng(0)
    for name, scale in {"embed": 40, "query": 1, "key": 1, "value": 1, "mix": 0.25, "up": 1, "down": 0.25}.items():
        w[name][:] = draw.standard_normal(SHAPES[name]) * SHAPES[name][0] ** -0.5 * scale
    counts = counts.astype(np.float64).reshape(SIDE, SIDE) + 0.1
    w["class_bias"][:] = np.log(counts.sum(1) / counts.sum())
    w["member_bias"][:] = np.log(counts / counts.sum(1, keepdims=True))
    return state


def model_of(state: np.ndarray) -> AttentionModel:
    mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
    return AttentionModel(_named(state[0]) | {"mask": mask, "seen": np.tri(WINDOW, dtype=np.float32)}, WINDOW)


def train_attention(state: np.ndarray, batches: Iterable[np.ndarray], rate: float) -> None:
    """Take an Adam step for each batch of windows, rows of ``WINDOW`` ids and the one that follows, and update ``state``."""
    weights, first, second = state
    model, fresh, step = model_of(state), not second.any(), 0
    for step, windows in enumerate(batches, 1):
        found = _slopes(model, windows[:, :-1], windows[:, 1:].ravel())
        slope = np.concatenate([found[name].ravel() for name in SHAPES])
        first += np.float32(0.1) * (slope - first)
        slope *= slope
        slope -= second
        slope *= np.float32(0.01)
        second += slope
        # Means that began at zero are too small by these shares.
        low, square = (1 - 0.9**step, 1 - 0.99**step) if fresh else (1, 1)
        pace = rate * (min(1, step / 50) if fresh else 1) / low
        np.multiply(second, np.float32(1 / square), out=slope)
        np.sqrt(slope, out=slope)
        slope += np.float32(1e-8)
        np.divide(first, slope, out=slope)
        slope *= np.float32(pace)
        weights -= slope
    if fresh and step:
        first /= np.float32(1 - 0.9**step)
        second /= np.float32(1 - 0.99**step)


def _slopes(model: AttentionModel, ids: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """The derivatives of the mean loss by each weight."""
    w, f = model.weights, model._forward(ids)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    out, rows, share = flat(f["out"]), np.arange(len(wanted)), np.float32(1 / len(wanted))
    error = _softmax(out @ w["class"] + w["class_bias"])
    error[rows, wanted // SIDE] -= 1
    error *= share
    slopes = {"class": out.T @ error, "class_bias": error.sum(0)}
    back = error @ w["class"].T
    order = np.argsort((wanted // SIDE).astype(np.uint8), kind="stable")
    edges = np.searchsorted(wanted[order] // SIDE, np.arange(SIDE + 1)).tolist()
    spans = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
    out, error, behind = out[order], np.empty((len(order), SIDE), np.float32), np.empty_like(out)
    for c, own in enumerate(spans):
        np.dot(out[own], w["member"][c], out=error[own])
        error[own] += w["member_bias"][c]
    _softmax(error)
    error[rows, wanted[order] % SIDE] -= 1
    error *= share
    slopes["member"], slopes["member_bias"] = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
    for c, own in enumerate(spans):
        np.dot(out[own].T, error[own], out=slopes["member"][c])
        slopes["member_bias"][c] = error[own].sum(0)
        np.dot(error[own], w["member"][c].T, out=behind[own])
    back[order] += behind
    back = back.reshape(f["out"].shape)
    hidden = (back @ w["down"].T) * (f["z"] > 0)
    slopes |= {"down": flat(f["z"]).T @ flat(back), "up": flat(f["h"]).T @ flat(hidden), "up_bias": flat(hidden).sum(0)}
    back = back + hidden @ w["up"].T
    slopes["mix"] = flat(f["mixed"]).T @ flat(back)
    mixed = back @ w["mix"].T
    value, attend = f["attend"].transpose(0, 2, 1) @ mixed, mixed @ f["v"].transpose(0, 2, 1)
    scores = f["attend"] * (attend - (attend * f["attend"]).sum(-1, keepdims=True)) * np.float32(WIDTH**-0.5)
    query, key = scores @ f["k"], scores.transpose(0, 2, 1) @ f["q"]
    x = back + query @ w["query"].T + key @ w["key"].T + value @ w["value"].T
    for name, slope in (("query", query), ("key", key), ("value", value)):
        slopes[name] = flat(f["x"]).T @ flat(slope)
    slopes["place"], slopes["embed"] = x.sum(0), np.zeros_like(w["embed"])
    order = np.argsort(ids.ravel(), kind="stable")
    found, heads = np.unique(ids.ravel()[order], return_index=True)
    slopes["embed"][found] = np.add.reduceat(flat(x)[order], heads)
    return slopes
