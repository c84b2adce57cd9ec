"""Mix sources to target weights along a training run whose weights change over time.

Every source has a weight schedule over training progress, from 0 to 1. Its integral sets the source's
share of all words; its shape sets when the words are used. Each source's documents are laid end to end
in a fixed random order, which gives every document an interval of the source's words. Inverting
the integrated schedule turns the interval's start into the moment of training at which the run reaches
it. Only per-source and per-bucket sums leave the tasks that read the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.text import WORD, stored, whole_text


@dataclass(frozen=True)
class Schedule:
    """A weight that moves linearly over training, from ``mean * (1 - drift)`` to ``mean * (1 + drift)``."""

    mean: float
    drift: float = 0.0


# Sources take these schedules in turn, in code-point order of their names, null last.
SCHEDULES = (Schedule(3, -0.5), Schedule(1), Schedule(2, 0.5))

# Sources are keyed by "=" and their name, so the key of a null source differs from all of them.
NO_SOURCE = ""


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the number of words ``size`` (null text: 0) and ``draw``, a fixed random number."""
    text = whole_text("text")
    return docs.select(
        "doc_id",
        "source",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", text).alias("draw"),
    )


def source_targets(totals: DataFrame, share: float, most: float, schedules: tuple[Schedule, ...]) -> DataFrame:
    """Add ``target`` and ``drift`` to one row per source (``_key``) with its ``source_size``.

    The targets sum to ``share`` times all words, split by mean weight. None exceeds ``most`` times its
    source; what a full source cannot take goes to the others by weight. With the sources sorted by how early
    they fill up, the common level per unit of weight is the largest that any split of full and open
    sources gives.
    """
    pick = lambda f: F.element_at(F.array(*[F.lit(float(f(s))) for s in schedules]), F.col("turn"))
    by_name = Window.orderBy(F.col("_key") == NO_SOURCE, "_key")
    t = totals.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(schedules) + 1).cast("int"))
    t = t.withColumns({"mean": pick(lambda s: s.mean), "drift": pick(lambda s: s.drift)})
    t = t.withColumn("full", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("full") / F.col("mean"), "_key")
    filled = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("mean").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    t = t.withColumn("level", (F.sum("source_size").over(everyone) * F.lit(float(share)) - filled) / open_weight)
    t = t.withColumn("target", F.least("full", F.max("level").over(everyone) * F.col("mean")))
    return t.select("_key", "source_size", "target", "drift")


def moment(used: Column, drift: Column) -> Column:
    """The training progress at which a linear schedule has used the share ``used`` of its words."""
    a, b = 1 - drift, 1 + drift
    root = F.sqrt(a * a + (b * b - a * a) * used)
    return F.when(used <= 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), 2 * used / (a + root)))


def plan_uses(
    sized: DataFrame,
    *,
    share: float = 1.5,
    most: float = 2.0,
    schedules: tuple[Schedule, ...] = SCHEDULES,
    buckets: int = 512,
) -> DataFrame:
    """Decide how many words the mix takes of every row, and when.

    ``sized`` has ``source``, ``size`` (words) and ``draw`` (a fixed random number per row); its other columns
    are kept. Added are ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``uses``, the progress at which
    each use of the row begins. A source's taken words sum to its rounded target: one row per pass may be
    used in part. Null is a source of its own. Rows without words take nothing. Equal rows are separate rows;
    which of them is taken does not matter. An empty table gives an empty result. Input columns with
    the names of added ones are replaced.

    A source may hold most rows: its running word count is cut into ``buckets``, each summed on its own.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(NO_SOURCE))
    rows = sized.drop("source_size", "target", "taken", "uses")
    rows = rows.withColumns({"_key": key, "_bucket": F.pmod("draw", F.lit(buckets)).cast("int")})
    sums = rows.groupBy("_key", "_bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("_key").agg(F.sum("words").alias("source_size")), share, most, schedules)
    before = F.sum("words").over(
        Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    plan = sums.select("_key", "_bucket", F.coalesce(before, F.lit(0)).alias("_before")).join(targets, "_key")
    order = Window.partitionBy("_key", "_bucket").orderBy("draw", "size")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("_earlier", earlier).join(plan, ["_key", "_bucket"])
    placed = placed.withColumn("_start", F.col("_before") + F.col("_earlier"))

    total, words = F.col("source_size"), F.round("target").cast("long")
    use = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), words - k * total - F.col("_start")))
    passes = max(1, int(-(-most // 1)))
    at = lambda k: F.when(use(k) > 0, moment((k * total + F.col("_start")) / words, F.col("drift")))
    taken = sum((use(k) for k in range(1, passes)), use(0)).cast("long")
    placed = placed.withColumns({"taken": taken, "uses": F.array_compact(F.array(*map(at, range(passes))))})
    return placed.drop("_key", "_bucket", "_before", "_earlier", "_start", "drift")


def mix(sized: DataFrame, **options) -> DataFrame:
    """``plan_uses`` in training order: sorted by ``first_at``, the progress at which a row is first used.

    ``again_at`` is that of its second use; both are null if there is none. Options are those of ``plan_uses``.
    """
    planned = plan_uses(sized.drop("first_at", "again_at"), **options)
    planned = planned.withColumns({"first_at": F.get("uses", F.lit(0)), "again_at": F.get("uses", F.lit(1))}).drop("uses")
    order = F.col("first_at").asc_nulls_last(), F.col("draw")
    return planned.repartitionByRange(*order).sortWithinPartitions(*order)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix uses them: left out or once per use, in training order, columns unchanged.

    A row that a pass uses in part is kept whole. Options are those of ``plan_uses``. The plan is made without the texts; they
    move once to meet it, by their hash, and once into order.
    """
    sized = word_sizes(docs)
    # Rows with equal id and text share a hash, and each of them takes one entry of the list.
    plan = stored(plan_uses(sized, **options).where("taken > 0").select("draw", "uses"), "mixture-plan")
    plan = plan.groupBy("draw").agg(F.collect_list("uses").alias("uses"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", whole_text("text")).alias("draw"))
    copy = F.row_number().over(Window.partitionBy("draw").orderBy("draw"))
    used = rows.withColumn("copy", copy).join(plan, "draw")
    used = used.select("row", "draw", F.explode(F.get("uses", F.col("copy") - 1)).alias("at"))
    return used.repartitionByRange("at", "draw").sortWithinPartitions("at", "draw").select("row.*")
