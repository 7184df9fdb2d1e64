"""Hand-history text to rows.

Every step of parsing one hand depends only on that hand's lines, so the whole
parse is done inside the hand's own row with Spark's array functions
(``transform``, ``filter``, ``aggregate``) and exploded only at the end.  The
ingest therefore never shuffles: files are read, split into hands and parsed
in the task that read them, however many files there are.  Carried state that
a line-by-line reader would keep in variables (the stage in force, the running
pot, each player's stack, the roster) becomes a lookup over the hand's own
arrays.

A hand occurrence is keyed by ``(path, hand_idx)``; body lines add ``line_no``
(0-based within the hand) and events add ``sub`` (0 for an action, 1 for a
payout read from the same line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.functions import patterns as P
from railbird.functions.columns import (
    MONEY,
    extract,
    money,
    normalise_line_ends,
    position_label,
    strip_white,
)

HAND_KEY = ["path", "hand_idx"]


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a column used once into its consumer, even into a lambda
    that runs per array element; binding intermediates this way keeps each
    evaluated once per hand.  The fold over no items hands its start value to
    ``body``; ``transform`` would do so too, but copies what ``body`` returns.
    """
    return F.aggregate(F.array(), value, lambda bound, _: bound, body)


def running(items: Column, combine) -> Column:
    """For each item of an array, all items up to it combined; ``combine(earlier, later)`` must be associative.

    Each pass doubles how far an item looks back, so the cost grows with ``n log n``.  A left fold that appends to an
    array would copy that array at every step.
    """
    distances = F.array(*[F.lit(1 << k) for k in range(31)])

    def scan(first: Column) -> Column:
        return F.aggregate(
            F.filter(distances, lambda d: d < F.size(first)),
            first,
            lambda acc, d: F.transform(
                acc, lambda item, i: F.when(i < d, item).otherwise(combine(F.get(acc, i - d), item))
            ),
        )

    return let(items, scan)


def _explode_rows(df: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """Inline an array of structs, dropping hands whose array is empty or NULL.

    The outer form stops Catalyst from inferring a ``size(array) > 0`` filter,
    which it would push below the projection and so compute the array twice.
    """
    out = df.select(*keep, F.inline_outer(array_col))
    return out.where(F.col("line_no").isNotNull())


HEADER_COLUMNS = ["hand_id", "stakes_sb", "stakes_bb", "date_time", "table", "button_seat"]


# ---------------------------------------------------------------- files, hands


def read_histories(files: DataFrame) -> DataFrame:
    """One row per file: ``path`` unchanged, ``text`` with CRLF and lone CR as LF."""
    return files.select("path", normalise_line_ends(F.col("text")).alias("text"))


def split_hands(histories: DataFrame) -> DataFrame:
    """Split each file's text into hand blocks at runs of three LF.

    ``hand_idx`` is the block's position among all pieces of the file, empty
    pieces included; pieces that are empty after stripping are not hands.
    """
    pieces = F.split(strip_white(F.col("text")), "\n\n\n", -1)
    blocks = F.transform(pieces, lambda p, i: F.struct(i.cast("long").alias("hand_idx"), strip_white(p).alias("hand_text")))
    return (
        histories.select("path", F.explode_outer(blocks).alias("b"))
        .select("path", "b.hand_idx", "b.hand_text")
        .where(F.col("hand_text") != "")
    )


def with_header(hands: DataFrame) -> DataFrame:
    """Add the line array, the six header fields and ``error`` to hand blocks.

    ``error`` names the first header field that failed to parse, in the order
    hand_id, stakes, date_time, table, button_seat, or is ``too_short`` for a
    block of one line; it is NULL for an accepted hand.
    """
    lines = F.split(F.col("hand_text"), "\n", -1)
    df = hands.withColumn("lines", lines)
    line1 = F.element_at(F.col("lines"), 1)
    line2 = F.try_element_at(F.col("lines"), F.lit(2))
    df = df.withColumns(
        {
            "hand_id": extract(line1, P.HAND_ID, 1),
            "stakes_sb": extract(line1, P.STAKES, 1),
            "stakes_bb": extract(line1, P.STAKES, 2),
            "date_time": extract(line1, P.DATE_TIME, 1),
            "table": extract(line2, P.TABLE, 1),
            "button_seat": extract(line2, P.BUTTON_SEAT, 1),
        }
    )
    error = (
        F.when(F.size("lines") < 2, F.lit("too_short"))
        .when(F.col("hand_id").isNull(), F.lit("hand_id"))
        .when(F.col("stakes_sb").isNull() | F.col("stakes_bb").isNull(), F.lit("stakes"))
        .when(F.col("date_time").isNull(), F.lit("date_time"))
        .when(F.col("table").isNull(), F.lit("table"))
        .when(F.col("button_seat").isNull(), F.lit("button_seat"))
    )
    return df.withColumn("error", error)


# ------------------------------------------------------------------ body lines


def _marker_stage(line: Column) -> Column:
    out = F
    for prefix, stage in P.STREET_MARKERS:
        out = out.when(line.startswith(prefix), F.lit(stage))
    return out.otherwise(F.lit(None).cast("string"))


def _raw_lines(lines: Column) -> Column:
    """Lines from the third on, with line_no, marker stage and seat-line flag."""
    n_body = F.greatest(F.size(lines) - 2, F.lit(0))
    return F.transform(
        F.slice(lines, 3, n_body),
        lambda line, i: F.struct(
            (i + 2).cast("long").alias("line_no"),
            line.alias("line"),
            F.when(line.startswith("Seat "), F.lit(None).cast("string")).otherwise(_marker_stage(line)).alias("marker"),
            line.startswith("Seat ").alias("is_seat"),
        ),
    )


def _body(raw: Column) -> Column:
    """kind is seat, marker or other; stage is the last marker's at or before the line."""

    def with_stages(raw: Column, markers: Column) -> Column:
        return F.transform(
            raw,
            lambda b, i: F.struct(
                b["line_no"].alias("line_no"),
                b["line"].alias("line"),
                F.when(b["is_seat"], F.lit("seat"))
                .when(b["marker"].isNotNull(), F.lit("marker"))
                .otherwise(F.lit("other"))
                .alias("kind"),
                F.coalesce(F.get(markers, i), F.lit("preflop")).alias("stage"),
            ),
        )

    def latest_markers(raw: Column) -> Column:
        return running(F.transform(raw, lambda b: b["marker"]), lambda earlier, later: F.coalesce(later, earlier))

    return let(raw, lambda raw: let(latest_markers(raw), lambda markers: with_stages(raw, markers)))


def body_column(lines: Column) -> Column:
    """The body lines of a hand as an array of (line_no, line, kind, stage)."""
    return _body(_raw_lines(lines))


# ---------------------------------------------------------------------- roster


def _roster(body: Column, button: Column) -> Column:
    """Seat lines matching the seat format as (line_no, name, seat_number, seat, chips_inicial)."""
    seat_lines = F.filter(body, lambda b: (b["kind"] == "seat") & (F.regexp_extract(b["line"], P.SEAT_LINE, 1) != ""))
    return F.transform(
        seat_lines,
        lambda b: let(
            F.regexp_extract(b["line"], P.SEAT_LINE, 1).try_cast("long"),
            lambda seat_number: F.struct(
                b["line_no"].alias("line_no"),
                F.regexp_extract(b["line"], P.SEAT_LINE, 2).alias("name"),
                seat_number.alias("seat_number"),
                position_label(seat_number, button).alias("seat"),
                money(F.regexp_extract(b["line"], P.SEAT_LINE, 3)).alias("chips_inicial"),
            ),
        ),
    )


# ---------------------------------------------------------------------- events


def _event(line_no, sub, name, action, amount, winner, chips_won, stage) -> Column:
    return F.struct(
        line_no.alias("line_no"),
        F.lit(sub).alias("sub"),
        name.alias("name"),
        action.alias("action"),
        amount.alias("amount"),
        winner.alias("winner"),
        chips_won.alias("chips_won"),
        stage.alias("stage"),
    )


def _candidates(body: Column) -> Column:
    """Street markers (sub -1), actions (sub 0) and showdown payouts (sub 1) in line order."""
    null_text = F.lit(None).cast("string")
    null_money = F.lit(None).cast(MONEY)

    # The unanchored patterns below backtrack over the whole line at every start
    # position when they cannot match; a native substring test skips those lines.
    def action_of(b: Column) -> Column:
        return let(
            F.when(F.contains(b["line"], F.lit(": ")), F.regexp_extract(b["line"], P.ACTION_LINE, 1)).otherwise(F.lit("")),
            lambda name: F.when(
                (b["kind"] == "other") & (name != ""),
                let(
                    F.regexp_extract(b["line"], P.ACTION_LINE, 2),
                    lambda act: _event(
                        b["line_no"], 0, name, act, money(extract(act, P.DECIMAL_AMOUNT, 1)), null_text, null_money, b["stage"]
                    ),
                ),
            ),
        )

    def payout_of(b: Column) -> Column:
        is_candidate = (b["kind"] == "other") & (b["stage"] == "showdown") & F.contains(b["line"], F.lit(" collected $"))
        return F.when(
            is_candidate,
            let(
                F.regexp_extract(b["line"], P.COLLECT_LINE, 1),
                lambda winner: F.when(
                    winner != "",
                    _event(
                        b["line_no"], 1, winner, null_text, null_money, winner,
                        money(F.regexp_extract(b["line"], P.COLLECT_LINE, 2)), b["stage"],
                    ),
                ),
            ),
        )

    def marker_of(b: Column) -> Column:
        return F.when(
            b["kind"] == "marker",
            _event(b["line_no"], -1, null_text, null_text, null_money, null_text, null_money, b["stage"]),
        )

    both = F.flatten(F.transform(body, lambda b: F.array(marker_of(b), action_of(b), payout_of(b))))
    return F.filter(both, lambda e: e.isNotNull())


def _since_markers(ev: Column) -> Column:
    """For each marker or event: ``seq``, the events since the last marker other than hole cards, and ``pot``, the
    amounts since the last flop marker."""
    zero = F.lit(0).cast(MONEY)

    def own(e: Column) -> Column:
        return F.struct(
            (e["sub"] >= 0).cast("long").alias("seq"),
            ((e["sub"] < 0) & (e["stage"] != "preflop")).alias("new_seq"),
            F.coalesce(e["amount"], zero).alias("pot"),
            ((e["sub"] < 0) & (e["stage"] == "flop")).alias("new_pot"),
        )

    def both(a: Column, b: Column) -> Column:
        return F.struct(
            F.when(b["new_seq"], b["seq"]).otherwise(a["seq"] + b["seq"]).alias("seq"),
            (a["new_seq"] | b["new_seq"]).alias("new_seq"),
            F.when(b["new_pot"], b["pot"]).otherwise((a["pot"] + b["pot"]).cast(MONEY)).alias("pot"),
            (a["new_pot"] | b["new_pot"]).alias("new_pot"),
        )

    return running(F.transform(ev, own), both)


def _seats_of(ev: Column, roster: Column) -> Column:
    """For each marker or event: ``entry``, the 0-based index of the latest earlier seat line with its name, and
    ``spent``, the name's amounts since that line.

    Seat lines and events are sorted by name and line, so that what belongs to a seat line follows it, and are put
    back in order afterwards; the seat lines then come last.  A repeated seat line starts its player's stack again.
    """
    zero = F.lit(0).cast(MONEY)

    def item(row: Column, sub: Column, order: Column, entry: Column, amount: Column) -> Column:
        return F.struct(
            row["name"].alias("name"),
            row["line_no"].alias("line_no"),
            sub.alias("sub"),
            order.alias("order"),
            entry.alias("entry"),
            F.coalesce(amount, zero).alias("spent"),
        )

    rows = F.concat(
        F.transform(ev, lambda e, i: item(e, e["sub"], i, F.lit(None).cast("int"), e["amount"])),
        F.transform(roster, lambda r, i: item(r, F.lit(-1), F.size(ev) + i, i, zero)),
    )

    def own(by_name: Column):
        return lambda r, i: F.struct(
            r["entry"].alias("entry"),
            r["spent"].alias("spent"),
            (r["entry"].isNotNull() | ~r["name"].eqNullSafe(F.get(by_name, i - 1)["name"])).alias("first"),
        )

    def both(a: Column, b: Column) -> Column:
        return F.struct(
            F.when(b["first"], b["entry"]).otherwise(a["entry"]).alias("entry"),
            F.when(b["first"], b["spent"]).otherwise((a["spent"] + b["spent"]).cast(MONEY)).alias("spent"),
            (a["first"] | b["first"]).alias("first"),
        )

    def in_order(by_name: Column, found: Column) -> Column:
        return F.array_sort(
            F.transform(
                by_name,
                lambda r, i: F.struct(
                    r["order"].alias("order"), F.get(found, i)["entry"].alias("entry"), F.get(found, i)["spent"].alias("spent")
                ),
            )
        )

    return let(
        F.array_sort(rows),
        lambda by_name: let(
            running(F.transform(by_name, own(by_name)), both), lambda found: in_order(by_name, found)
        ),
    )


def _resolve(ev: Column, roster: Column) -> Column:
    """The events with their seat, sequence number, pot and stack; markers leave no row."""

    def row(e: Column, since: Column, seat: Column) -> Column:
        entry = F.get(roster, seat["entry"])
        return F.struct(
            e["line_no"].alias("line_no"),
            e["sub"].alias("sub"),
            e["name"].alias("name"),
            e["action"].alias("action"),
            e["amount"].alias("amount"),
            e["winner"].alias("winner"),
            e["chips_won"].alias("chips_won"),
            e["stage"].alias("stage"),
            entry["line_no"].alias("roster_line_no"),
            entry["seat"].alias("seat"),
            entry["chips_inicial"].alias("chips_inicial"),
            since["seq"].alias("sequential_number"),
            since["pot"].alias("pot"),
            (entry["chips_inicial"] - seat["spent"]).cast(MONEY).alias("chips"),
        )

    def rows(ev: Column, since: Column, seats: Column) -> Column:
        resolved = F.transform(ev, lambda e, i: row(e, F.get(since, i), F.get(seats, i)))
        return F.filter(resolved, lambda r: r["sub"] >= 0)

    return let(
        ev,
        lambda ev: let(
            _since_markers(ev), lambda since: let(_seats_of(ev, roster), lambda seats: rows(ev, since, seats))
        ),
    )


# ------------------------------------------------------------ whole-hand parse


_PARSED: dict[bool, Column] = {}


def parsed_column(with_events: bool = True) -> Column:
    """The whole parse of an accepted hand as one struct (built once per process)."""
    if with_events not in _PARSED:
        _PARSED[with_events] = _build_parsed_column(with_events)
    return _PARSED[with_events]


def _build_parsed_column(with_events: bool) -> Column:
    """The whole parse of an accepted hand as one struct; NULL for a rejected hand.

    Fields: ``body``, ``roster`` and (optionally) ``events``.  Needs the columns
    added by :func:`with_header`.
    """
    button = F.col("button_seat").try_cast("long")

    def from_body(body: Column) -> Column:
        return let(
            _roster(body, button),
            lambda roster: F.struct(
                body.alias("body"),
                roster.alias("roster"),
                *([_resolve(_candidates(body), roster).alias("events")] if with_events else []),
            ),
        )

    return F.when(F.col("error").isNull(), let(body_column(F.col("lines")), from_body))


def parse_hands(hands: DataFrame, with_events: bool = True) -> DataFrame:
    """Hand blocks with header fields, ``error`` and the ``parsed`` struct (one row per hand)."""
    return with_header(hands).withColumn("parsed", parsed_column(with_events))


def hand_replay(files: DataFrame) -> DataFrame:
    """One row per accepted hand occurrence with its action-table rows as an array in line order.

    The array is the one the parse builds, so nothing is shuffled or grouped.
    """
    parsed = parse_hands(split_hands(read_histories(files))).where(F.col("error").isNull())

    def entry(e: Column) -> Column:
        return F.struct(
            e["line_no"].alias("line_no"),
            e["sub"].alias("sub"),
            e["stage"].alias("stage"),
            e["sequential_number"].alias("sequential_number"),
            _player(e).alias("player"),
            e["seat"].alias("seat"),
            e["action"].alias("action"),
            e["winner"].alias("winner"),
            *[e[c].cast("double").alias(c) for c in ("chips_won", "chips", "pot")],
        )

    events = F.transform("parsed.events", entry)
    return parsed.select(*HAND_KEY, *HEADER_COLUMNS, F.size("parsed.events").cast("long").alias("n_events"), events.alias("events"))


def _player(event) -> Column:
    """Who an event belongs to: the actor, or the winner of a payout if a seat line names them."""
    return F.when(event["sub"] == 0, event["name"]).when(event["roster_line_no"].isNotNull(), event["winner"])


def _action_rows_from(parsed: DataFrame) -> DataFrame:
    return _action_columns(_explode_rows(parsed, "parsed.events", *HAND_KEY, *HEADER_COLUMNS))


def _action_columns(ev: DataFrame, *others: str | Column) -> DataFrame:
    return ev.select(
        "path",
        "hand_idx",
        "line_no",
        "sub",
        *HEADER_COLUMNS,
        "seat",
        _player(ev).alias("player"),
        F.col("chips_inicial").cast("double").alias("chips_inicial"),
        F.col("chips").cast("double").alias("chips"),
        "stage",
        F.col("pot").cast("double").alias("pot"),
        "sequential_number",
        F.lit(None).cast("string").alias("hand"),
        "action",
        "winner",
        F.col("chips_won").cast("double").alias("chips_won"),
        *others,
    )


def action_table(files: DataFrame) -> DataFrame:
    """The typed action table over history files ``(path, text)``.

    One row per action or payout of every accepted hand; nothing is
    deduplicated, so a hand present in two files is parsed twice.
    """
    return actions_of(split_hands(read_histories(files)))


def actions_of(hands: DataFrame) -> DataFrame:
    """The action table over hand blocks ``(path, hand_idx, hand_text)``, wherever they were read."""
    return _action_rows_from(parse_hands(hands))


def hand_rejects(files: DataFrame) -> DataFrame:
    """Hand blocks whose header does not parse, with the reason."""
    hands = with_header(split_hands(read_histories(files)))
    return hands.where(F.col("error").isNotNull()).select(
        "path",
        "hand_idx",
        F.col("error").alias("reason"),
        F.element_at("lines", 1).alias("first_line"),
        "hand_text",
    )


ACCEPTED, REJECTED = "accepted", "rejected"


def actions_and_rejects(files: DataFrame) -> DataFrame:
    """The rows of :func:`action_table` and of :func:`hand_rejects` from one reading and one parse of the files.

    ``outcome`` tells them apart.  The columns that only the other kind has are NULL.
    """
    hands = parse_hands(split_hands(read_histories(files)))
    rejected = F.col("error").isNotNull()
    hands = hands.select(
        *HAND_KEY,
        *HEADER_COLUMNS,
        F.col("error").alias("reason"),
        F.when(rejected, F.element_at("lines", 1)).alias("first_line"),
        F.when(rejected, F.col("hand_text")).alias("hand_text"),
        "parsed",
    )
    rows = hands.select(*[c for c in hands.columns if c != "parsed"], F.inline_outer("parsed.events"))
    outcome = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome")
    kept = rows.where(F.col("line_no").isNotNull() | F.col("reason").isNotNull())
    return _action_columns(kept, "reason", "first_line", "hand_text", outcome)


# ----------------------------------------------------- row views of the stages


def hand_headers(files: DataFrame) -> DataFrame:
    hands = with_header(split_hands(read_histories(files)))
    return hands.select(*HAND_KEY, *HEADER_COLUMNS, "error")


def hand_lines(files: DataFrame) -> DataFrame:
    """Body lines of every block, accepted or not, with their kind."""
    hands = with_header(split_hands(read_histories(files))).withColumn("body", body_column(F.col("lines")))
    return _explode_rows(hands, "body", *HAND_KEY).select(*HAND_KEY, "line_no", "line", "kind")


def line_stages(files: DataFrame) -> DataFrame:
    hands = parse_hands(split_hands(read_histories(files)), with_events=False)
    return _explode_rows(hands, "parsed.body", *HAND_KEY).select(*HAND_KEY, "line_no", "stage")


def _roster_rows(files: DataFrame) -> DataFrame:
    hands = parse_hands(split_hands(read_histories(files)), with_events=False)
    return _explode_rows(hands, "parsed.roster", *HAND_KEY, "stakes_sb", "stakes_bb")


def seat_roster(files: DataFrame) -> DataFrame:
    return _roster_rows(files).select(
        *HAND_KEY, "line_no", "name", "seat_number", F.col("chips_inicial").cast("double").alias("chips_inicial")
    )


def seat_positions(files: DataFrame) -> DataFrame:
    return _roster_rows(files).select(*HAND_KEY, "line_no", "name", "seat_number", "seat")


def seats_with_stakes(files: DataFrame) -> DataFrame:
    """Seat lines of accepted hands with the hand's stakes text."""
    return _roster_rows(files).select(
        "stakes_sb", "stakes_bb", F.col("chips_inicial").cast("double").alias("chips_inicial")
    )


def _events(files: DataFrame) -> DataFrame:
    return _explode_rows(parse_hands(split_hands(read_histories(files))), "parsed.events", *HAND_KEY, "hand_id")


def action_rows(files: DataFrame) -> DataFrame:
    return (
        _events(files)
        .where(F.col("sub") == 0)
        .select(*HAND_KEY, "line_no", "name", "action", F.col("amount").cast("double").alias("amount"))
    )


def payout_rows(files: DataFrame) -> DataFrame:
    return (
        _events(files)
        .where(F.col("sub") == 1)
        .select(*HAND_KEY, "line_no", "winner", F.col("chips_won").cast("double").alias("chips_won"))
    )


def hand_events(files: DataFrame) -> DataFrame:
    return _events(files).select(
        *HAND_KEY,
        "line_no",
        "sub",
        "name",
        "action",
        F.col("amount").cast("double").alias("amount"),
        "winner",
        F.col("chips_won").cast("double").alias("chips_won"),
    )


def roster_lookup(files: DataFrame) -> DataFrame:
    return _events(files).select(
        *HAND_KEY,
        "line_no",
        "sub",
        "roster_line_no",
        "seat",
        F.col("chips_inicial").cast("double").alias("chips_inicial"),
    )


def sequence_numbers(files: DataFrame) -> DataFrame:
    return _events(files).select(*HAND_KEY, "line_no", "sub", "sequential_number")


def running_pot(files: DataFrame) -> DataFrame:
    return _events(files).select(*HAND_KEY, "line_no", "sub", F.col("pot").cast("double").alias("pot"))


def running_stacks(files: DataFrame) -> DataFrame:
    return _events(files).select(*HAND_KEY, "line_no", "sub", F.col("chips").cast("double").alias("chips"))


def unseated_actors(files: DataFrame) -> DataFrame:
    """Names that act or collect in a hand occurrence without a seat line before.

    The rows of one hand occurrence come from one task, so the partial
    aggregation collapses them before the shuffle.
    """
    ev = _events(files).where(F.col("roster_line_no").isNull())
    return ev.groupBy(*HAND_KEY, "name").agg(
        F.first("hand_id").alias("hand_id"),
        F.count(F.when(F.col("sub") == 0, 1)).alias("n_actions"),
        F.count(F.when(F.col("sub") == 1, 1)).alias("n_payouts"),
    )
