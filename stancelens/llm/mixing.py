"""Mix documents of several sources so that each source gives a set number of words.

The weights are those of entropy balancing: among all ways to reach every
source's target, take the one that departs least, in relative entropy over
words, from taking each word once. Its solution tilts each document's rate
exponentially, ``exp(lambda)`` with one multiplier per constraint, and the
multipliers minimise a convex dual, which Newton steps solve. Since the
constraints are word totals of disjoint sources, gradient and curvature need
only the grouped word sums, so the steps run on one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words of the whole mix, as a share of all words.
MIX_SHARE = 1.5
# Times that a document may be taken at most.
MAX_COPIES = 2.0
# Documents of one source that one task puts in order.
GROUP_ROWS = 10_000
# Newton starts at 0 and falls by less than 1 a step until it converges, so this reaches rates of exp(-50).
NEWTON_STEPS = 64


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, cap: float = MAX_COPIES
) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in order of their names (null last) share ``share`` of all words by
    weight. No target exceeds ``cap`` times its source; the excess goes to the
    others by weight. With sources ordered by the level at which each is full,
    the full ones are a prefix, so running sums find the common level at once.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    so_far = by_level.rowsBetween(Window.unboundedPreceding, 0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    table = (
        totals.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(cap)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("_open", F.sum("_weight").over(every) - F.sum("_weight").over(so_far))
        .withColumn("_used", F.sum("_cap").over(so_far))
        .withColumn("_is_full", F.col("_used") + F.col("_full_at") * F.col("_open") <= F.col("_budget"))
    )
    full = F.col("_is_full")
    level = (F.col("_budget") - F.coalesce(F.sum(F.when(full, F.col("_cap"))).over(every), F.lit(0.0))) / F.sum(
        F.when(~full, F.col("_weight"))
    ).over(every)
    return table.select(
        "source", "source_size", F.when(full, F.col("_cap")).otherwise(F.least("_cap", level * F.col("_weight"))).alias("target")
    )


def tilt(size: Column, target: Column) -> Column:
    """The multiplier of a source: Newton steps on the dual ``size * exp(x) - target * x``.

    The gradient is ``size * exp(x) - target`` and the curvature
    ``size * exp(x)``. A source without words keeps multiplier 0.
    """
    step = lambda x, _: x - F.lit(1.0) + target / (size * F.exp(x))
    return F.when(size > 0, F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)).otherwise(F.lit(0.0))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size, source_size, target, rate, taken``: how many of its words the mix takes.

    The rates of a source are rounded into copies along a reproducible random
    order of its documents: all get the whole part, and the first ones get one
    copy more, until the source's target is met; the last of these is cut
    there. So each source meets its target to a word and no document is taken
    more than ``MAX_COPIES`` times.

    Reads ``doc_id, text, source``. A null text or source is an empty text and
    a source of its own; repeated rows are taken as separate documents; an
    empty table gives an empty result; columns of ``docs`` that bear a result's
    name are replaced.
    """
    checkpoint_root(docs.sparkSession)
    groups = max(1, docs.count() // GROUP_ROWS)
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"_in_{i}") for i, c in enumerate(docs.columns)],
        F.col("source").alias("_source"),
        word_count(F.col("text")).alias("_size"),
        place.alias("_place"),
        F.pmod(place, F.lit(groups)).alias("_group"),
    )
    # One row per source and group of documents; everything about sources follows from it.
    sums = rows.groupBy(F.col("_source").alias("source"), F.col("_group").alias("part")).agg(F.sum("_size").alias("words")).checkpoint()
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    rates = targets.withColumn("rate", F.exp(tilt(F.col("source_size"), F.col("target"))))
    plan = starts.alias("a").join(rates.alias("b"), F.expr("a.source <=> b.source")).select(
        "a.source", "part", "start", "source_size", "target", "rate"
    )
    inside = Window.partitionBy("_source", "_group").orderBy("_place", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    joined = placed.join(plan, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_group") == F.col("part")))
    wanted = F.round(F.col("rate") * F.col("source_size")).cast("long")
    whole = F.coalesce(F.floor(F.try_divide(wanted, F.col("source_size"))), F.lit(0)).cast("long")
    more = wanted - whole * F.col("source_size") - F.col("start") - F.col("_before")
    taken = whole * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), more))
    results = ["size", "source_size", "target", "rate", "taken"]
    kept = [F.col(f"_in_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in results]
    return joined.select(*kept, F.col("_size").alias("size"), "source_size", "target", "rate", taken.cast("long").alias("taken"))


def take_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as ``mix_documents`` takes it, to the nearest whole copy."""
    mixed = mix_documents(docs, seed)
    copies = F.coalesce(F.round(F.try_divide(F.col("taken"), F.col("size"))), F.lit(0)).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
