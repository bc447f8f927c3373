"""Audit how filters of a corpus interact: what each one removes, in every order of applying them.

The ids of the rows that fail a filter are stored, one table per filter. What a
filter removes after some others is its table less those of the others, found by
anti joins; semi joins with labelled ids tell which of the removed rows were
good or toxic. The order of earlier filters doesn't matter, so each set of them
is worked out once. All sets grow side by side, one filter at a time, which
takes one join per filter instead of one per order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from stancelens.session import checkpoint_root, fresh_dir
from stancelens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]++"
MIN_WORDS = 50
# Percent of a text's words that must differ from one another, and of its characters that may be capitals.
MIN_DISTINCT = 65
MAX_CAPITALS = 5
SYMBOLS = "[#$%&*|]"
# Few words, repetitive, many capitals, symbols, copy of an earlier document.
FILTERS = ("A", "B", "C", "D", "E")
COPY_FILTER = "E"


def measure_texts(docs: DataFrame, part: str = "source") -> DataFrame:
    """``row, doc_id, part, text_a, text_b`` and a flag for each filter that looks at one text alone.

    ``row`` tells rows apart once the result is stored; ``text_a`` and
    ``text_b`` are equal for equal texts only.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text")
    )
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    flags = {
        "A": F.size("words") < MIN_WORDS,
        "B": F.size(F.array_distinct("words")) * 100 < F.size("words") * MIN_DISTINCT,
        "C": capitals * 100 > F.length("text") * MAX_CAPITALS,
        "D": F.rlike("text", F.lit(SYMBOLS)),
    }
    return rows.select(
        "row", "doc_id", "part", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"), *[f.alias(name) for name, f in flags.items()]
    )


def later_copies(measured: DataFrame) -> DataFrame:
    """The rows whose text also stands under a smaller id; a null id counts as larger than all others.

    Every text's least id is known from one grouped pass, and all other rows of
    the text are copies. The join takes text and id together, so a text with
    very many copies spreads over all tasks.
    """
    first = measured.groupBy(F.col("text_a").alias("first_a"), F.col("text_b").alias("first_b")).agg(F.min("doc_id").alias("first_id"))
    is_first = (F.col("text_a") == F.col("first_a")) & (F.col("text_b") == F.col("first_b")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return measured.join(first, is_first, "left_anti")


def store_failing_ids(measured: DataFrame, path: str) -> DataFrame:
    """Write one table of ``row, doc_id, part`` per filter below ``path``; return them all, told apart by ``filter``."""
    alone = [F.when(F.col(name), F.lit(name)) for name in FILTERS if name != COPY_FILTER]
    failing = measured.withColumn("filter", F.explode(F.array_compact(F.array(*alone)))).select("row", "doc_id", "part", "filter")
    copies = later_copies(measured).select("row", "doc_id", "part", F.lit(COPY_FILTER).alias("filter"))
    failing.unionByName(copies).write.partitionBy("filter").parquet(path)
    return measured.sparkSession.read.schema(failing.schema).parquet(path)


def removed_after(failing: DataFrame, losses: dict[str, DataFrame], filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """``part, filter, before, removed`` and a count per entry of ``losses``.

    ``before`` has bit i set if ``filters[i]`` was applied earlier. Each count
    tells how many of the removed rows have their ``doc_id`` in that table.
    Combinations that remove nothing have no row.
    """
    counted = failing.withColumn("counts", F.lit("removed"))
    for name, ids in losses.items():
        counted = counted.unionByName(failing.join(ids, "doc_id", "left_semi").withColumn("counts", F.lit(name)))
    left = counted.select("row", "part", "filter", "counts", F.lit(0).alias("before"))
    for i, name in enumerate(filters):
        # Each row goes on without the filter, and also with it unless it fails there.
        both = F.when(F.col("filter") == name, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1 << i)))
        ids = failing.where(F.col("filter") == name).select(F.col("row").alias("failing"))
        left = left.withColumn("added", F.explode(both))
        left = left.join(ids, (F.col("row") == F.col("failing")) & (F.col("added") > 0), "left_anti")
        left = left.withColumn("before", F.col("before") + F.col("added")).drop("added")
    count = lambda name: F.count_if(F.col("counts") == name).alias(name)
    return left.groupBy("part", "filter", "before").agg(count("removed"), *[count(name) for name in losses])


def filter_orders(spark: SparkSession, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """``filter_order, step, filter, before`` for each step of every order."""
    rows = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, start=1):
            rows.append((name, step, filters[i], before))
            before |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, filter string, before int")


def audit_orders(parts: DataFrame, removed: DataFrame, losses: list[str], filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """Every step of every order for each row of ``parts`` (``part, n_rows``), zeros included."""
    spark = parts.sparkSession
    every = parts.withColumn("filter", F.explode(F.array(*[F.lit(name) for name in filters])))
    every = every.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
    known = every.join(removed, ["part", "filter", "before"], "left").na.fill(0, ["removed", *losses])
    steps = known.join(filter_orders(spark, filters), ["filter", "before"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    same_filter = Window.partitionBy("part", "filter")
    fails = F.max(F.when(F.col("before") == 0, F.col("removed"))).over(same_filter)
    alone = F.min("removed").over(same_filter)  # least after all others, which come before it in some order
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("n_rows") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (fails - F.col("removed")).alias("redundant"),
        alone.alias("unique_fails"),
        *losses,
        F.sum("removed").over(same_filter).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    One row per source, order of the five filters and step. ``redundant`` counts
    rows that fail the step's filter but went earlier, ``unique_fails`` those
    that no other filter removes, and ``shapley`` is the sum of what the filter
    removes over all orders, so divided by their number it is the filter's fair
    share.

    Reads ``doc_id, text, source`` and ``doc_id, quality, toxic``. Null texts
    are empty, null sources are named like an empty one, repeated rows count
    each time and aren't copies of one another, a row without an id has no
    labels, and repeated labels count once. An empty table gives an empty
    result; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    measured = measure_texts(docs).checkpoint()
    failing = store_failing_ids(measured, fresh_dir(spark, "failing-ids"))
    losses = {
        "good_lost": labels.where("quality = 1").select("doc_id"),
        "toxic_lost": labels.where("toxic = 1").select("doc_id"),
    }
    parts = measured.groupBy("part").agg(F.count("*").alias("n_rows"))
    return audit_orders(parts, removed_after(failing, losses), list(losses))


def audit_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the corpus filters interact in each source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
