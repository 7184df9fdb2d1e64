"""Finding benchmark items in documents, with up to a few per cent of their characters changed.

An item with a budget of ``k`` edits is cut into ``k + 1`` pieces.  A copy within the budget leaves at least one piece
unchanged, so exact hits of pieces give all candidates, and Myers' bit-parallel edit distance checks each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.tables import document_chunks, keep_rows, texts


def normalised(text: str) -> str:
    """Lower case, and single spaces for runs of white space."""
    return " ".join(text.lower().split())


def closest_distance(item: str, text: str) -> int:
    """The fewest edits between ``item`` and any part of ``text``; one step per character of ``text``."""
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for char in text:
        equal = places.get(char, 0)
        level = equal | down
        equal |= ((equal & up) + up) ^ up
        rise, fall = down | (full & ~(equal | up)), up & equal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(level | rise)), rise & level
        best = min(best, score)
    return best


class ItemMatcher:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(number, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(edges, edges[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int | None, int]:
        """The distance of each item that occurs within its budget, by its id."""
        text, begins = normalised(text), {}
        for end, (size, uses) in self.pieces.iter(text):
            for i, offset in uses:
                begins.setdefault(i, set()).add(end + 1 - size - offset)
        found: dict[int | None, int] = {}
        for i, places in begins.items():
            number, item, budget = self.items[i]
            if len(item) < self.min_chars:  # only as words of their own
                sides = ((text[begin - 1 : begin], text[begin + len(item) : begin + len(item) + 1]) for begin in places)
                if any(not before.isalnum() and not after.isalnum() for before, after in sides):
                    found[number] = 0
                continue
            distance, reach = budget + 1, -1
            for begin in sorted(places):
                if text.startswith(item, max(begin, 0)):
                    distance = 0
                    break
            else:
                for begin in sorted(places):  # places close together are searched as one stretch of text
                    if begin + len(item) + budget <= reach:
                        continue
                    reach = begin + len(item) + 3 * budget
                    distance = min(distance, closest_distance(item, text[max(0, begin - budget) : reach]))
            if distance <= budget:
                found[number] = min(distance, found.get(number, distance))
        return found


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of a bounded size, fetched one block at a time."""
    block, held = [], 0
    for number, text in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = normalised(text)
        if not text.strip():
            continue
        if block and held + len(text) > block_chars:
            yield block
            block, held = [], 0
        block.append((number, text))
        held += len(text)
    if block:
        yield block


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40, block_chars: int = 8_000_000
) -> DataFrame:
    """``(doc_id, item_id, distance)`` for every item that a document holds within ``error_rate`` of its length.

    Case and the amount of white space do not count.  The items go to the documents in blocks of ``block_chars``
    characters, so no task holds more however large the benchmark is, and only hits are shuffled.

    Items of fewer than ``min_chars`` characters count only word for word, and not as a part of longer words.  Items
    without text are passed over.
    Items that share an id are one item with several texts, and likewise for documents: the smallest distance counts.
    Null texts hold nothing; a null ``doc_id`` or ``item_id`` is reported as null.
    """
    source = texts(docs)
    schema = "doc_id long, item_id long, distance long"

    def hits(block: list[tuple[int | None, str]]) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(block, error_rate, min_chars)
            for ids, parts in document_chunks(batches, 8 << 20):
                rows = [(doc, *hit) for doc, p in zip(ids, parts, strict=True) for hit in matcher.find(p.decode()).items()]
                columns = zip(*rows, strict=True) if rows else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance"])

        return source.mapInArrow(match, schema)

    found = [hits(block) for block in item_blocks(benchmark, block_chars)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40, block_chars: int = 8_000_000
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def free_of(block: list[tuple[int | None, str]]) -> Callable[[], Callable[[bytes], bool]]:
        def make_test() -> Callable[[bytes], bool]:
            matcher = ItemMatcher(block, error_rate, min_chars)
            return lambda text: not matcher.find(text.decode())

        return make_test

    for block in item_blocks(benchmark, block_chars):
        docs = keep_rows(docs, free_of(block))
    return docs
