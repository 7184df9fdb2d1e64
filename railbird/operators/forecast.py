"""How likely a player is to fold, check, call, bet or raise next, learned from past hands.

What a player can and will do depends mostly on the situation: the street, whether there is a bet to answer, how often
it was raised and how many called.  The forecast is the share of each action among past decisions in the same
situation.  Rare situations lean on the wider one they belong to, so every action keeps some probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions import patterns as P
from railbird.operators.stats import FLAGS, action_features

#: What the same hand shows before a decision, from the widest description to the narrowest.
SITUATION = ["stage", "to_answer", "raises_before", "blind", "calls_before", "acted"]
LEVELS = [SITUATION[:1], SITUATION[:4], SITUATION]
DECISION_KEY = ["path", "hand_idx", "line_no"]
WEIGHT = 5.0  #: decisions that the wider situation counts for


def decisions(actions: DataFrame) -> DataFrame:
    """Every fold, check, call, bet or raise of a seated player, with the situation before it.

    Situations are looked up among the earlier rows of the same street of the same hand occurrence.
    """
    street = Window.partitionBy("path", "hand_idx", "stage").orderBy("line_no", "sub")
    before = street.rowsBetween(Window.unboundedPreceding, -1)
    own_before = Window.partitionBy("path", "hand_idx", "stage", "player").orderBy("line_no", "sub").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Streets are the only stages with decisions; posted blinds are rows of the first one.
    feats = action_features(actions.where(F.col("stage").isin(P.STREETS)))
    raised = F.col("bet") + F.col("raise")
    seen = feats.select(
        *DECISION_KEY,
        "hand_id",
        "date_time",
        "player",
        "seat",
        "stage",
        *FLAGS,
        F.least(F.coalesce(F.sum(raised).over(before), F.lit(0)), F.lit(3)).cast("int").alias("raises_before"),
        F.least(F.coalesce(F.sum("call").over(before), F.lit(0)), F.lit(3)).cast("int").alias("calls_before"),
        F.max(F.when(raised > 0, F.col("line_no"))).over(before).alias("last_raise"),
        F.max("line_no").over(own_before).alias("last_own"),
        F.coalesce(
            F.max(F.when(F.col("action").contains("big blind"), 2).when(F.col("action").contains("blind"), 1)).over(own_before),
            F.lit(0),
        ).alias("blind"),
    )
    made = seen.where(F.col("seat").isNotNull() & (sum(F.col(f) for f in FLAGS) == 1))
    own = F.coalesce("last_own", F.lit(-1))
    return made.select(
        *DECISION_KEY,
        "hand_id",
        "date_time",
        "player",
        *SITUATION[:1],
        (F.coalesce("last_raise", F.lit(-1)) > own).alias("to_answer"),
        "raises_before",
        "blind",
        "calls_before",
        F.col("last_own").isNotNull().alias("acted"),
        F.coalesce(*[F.when(F.col(f) == 1, F.lit(f)) for f in FLAGS]).alias("actual"),
    )


def learn_actions(past: DataFrame) -> DataFrame:
    """Probability of each action per situation, one row for each that occurs; at most a few hundred rows."""
    table = past.groupBy(*SITUATION).agg(*[F.count(F.when(F.col("actual") == f, 1)).alias(f) for f in FLAGS])
    shares = [F.lit(1 / len(FLAGS))] * len(FLAGS)
    for level in LEVELS:
        same = Window.partitionBy(*level)
        counts = [F.sum(f).over(same) for f in FLAGS]
        total = sum(counts[1:], counts[0])
        names = [f"{f}_{len(level)}" for f in FLAGS]
        table = table.withColumns(
            {name: (count + WEIGHT * share) / (total + WEIGHT) for name, count, share in zip(names, counts, shares, strict=True)}
        )
        shares = [F.col(name) for name in names]
    widths = [len(level) for level in LEVELS]
    return table.select(*SITUATION, *[F.col(f"{f}_{w}").alias(f"p_{f}_{w}") for w in widths for f in FLAGS])


def forecast(situations: DataFrame, learned: DataFrame) -> DataFrame:
    """Add ``p_fold`` to ``p_raise`` from a learned table; unseen situations take the widest one's that is known.

    ``learned`` has at most one row per combination of the few values of each part of a situation, so it is broadcast.
    """
    out = situations
    for level in LEVELS:
        names = [f"p_{f}_{len(level)}" for f in FLAGS]
        out = out.join(F.broadcast(learned.select(*level, *names).distinct()), level, "left")
    widths = [len(level) for level in reversed(LEVELS)]
    return out.select(
        *situations.columns,
        *[F.coalesce(*[F.col(f"p_{f}_{w}") for w in widths], F.lit(1 / len(FLAGS))).alias(f"p_{f}") for f in FLAGS],
    )


def last_learning_hand(made: DataFrame, share: tuple[int, int] = (4, 5)) -> tuple[str, str] | None:
    """The (date_time, hand_id) of the last hand in the first ``share`` of all hands by time; None if there is none.

    Hands are sorted over many tasks and counted per task; only the task that holds the cut is then looked at.
    """
    hands = made.groupBy("hand_id").agg(F.min("date_time").alias("date_time"))
    in_order = hands.repartitionByRange("date_time", "hand_id").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = sorted(in_order.groupBy("part").count().collect())
    wanted = sum(n for _, n in sizes) * share[0] // share[1]
    if wanted == 0:
        return None
    for part, n in sizes:
        if wanted <= n:
            cut = in_order.where(F.col("part") == part).orderBy("date_time", "hand_id").offset(wanted - 1).first()
            return cut["date_time"], cut["hand_id"]
        wanted -= n


def split_by_time(made: DataFrame, cut: tuple[str, str] | None) -> tuple[DataFrame, DataFrame]:
    """Decisions of hands up to the cut, and of later hands.  A hand counts at its earliest date."""
    if cut is None:
        return made.limit(0), made
    first = F.min("date_time").over(Window.partitionBy("hand_id"))
    marked = made.withColumn("learning", F.struct(first, F.col("hand_id")) <= F.struct(F.lit(cut[0]), F.lit(cut[1])))
    return marked.where("learning").drop("learning"), marked.where("not learning").drop("learning")
