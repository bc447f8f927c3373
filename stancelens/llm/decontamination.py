"""Find passages of benchmark items in training documents with a positional inverted index.

Every training word is posted with the word after it: a posting names the pair,
the text and the place. Postings are stored once, whatever the size of the
benchmark. A benchmark passage is looked up by its rarest pair. Where that pair
stands, less its place in the item, is where the item would begin, and the
postings of the passage's other pairs, shifted alike, are intersected there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancelens.llm.arrays import LOWER, PLAIN_BYTES, byte_codes, mix, span_hashes, text_slices, word_spans
from stancelens.session import fresh_dir
from stancelens.sources.tables import read_table

PASSAGE_WORDS = 10
# Words that may differ in a proximity match.
MAX_CHANGED = 2
# Bits of the filter that keeps pairs foreign to the benchmark out of the index; 8 MB for any benchmark.
FILTER_BITS = 1 << 26


def _postings(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key, n_words, at, term`` of each word pair of ``text``.

    Single words are terms too: without ``wanted`` only where they are a whole
    text. ``wanted`` is a filter of bits, and terms whose bit isn't set are left out.
    """
    shared = None if wanted is None else rows.sparkSession.sparkContext.broadcast(wanted)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in text_slices(batches):
            data = LOWER[data]
            start, end, first = word_spans(data, ends, PLAIN_BYTES)
            words = span_hashes(byte_codes(data), start, end)
            length = np.diff(first)
            row = np.repeat(np.arange(len(length)), length)
            singles = np.arange(len(words)) if shared else np.flatnonzero(length[row] == 1)
            pairs = np.flatnonzero(row[:-1] == row[1:])
            terms = np.concatenate([words[singles], mix(words[pairs] * np.uint64(0x9E3779B97F4A7C15) + words[pairs + 1])])
            index = np.concatenate([singles, pairs])
            if shared:
                bit = terms & np.uint64(FILTER_BITS - 1)
                known = (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                terms, index = terms[known], index[known]
            row = row[index]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row)), pa.array(length[row]), pa.array(index - first[row]), pa.array(terms.view(np.int64))],
                names=[key, "n_words", "at", "term"],
            )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(post, f"{key} {kind}, n_words long, at long, term long")


def _with_word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in text_slices(batches):
            first = word_spans(LOWER[data], ends, PLAIN_BYTES)[2]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(first))], names=[*batch.schema.names, "n_words"])

    return docs.mapInArrow(count, StructType([*docs.schema.fields]).add("n_words", "long"))


def term_filter(terms: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits with the bit of each ``term`` set, as bytes."""
    bit = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1))
    set_bits = terms.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(term & 7 AS int))")).alias("bits"))
    found = set_bits.toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return table


def _with_anchors(terms: DataFrame, postings: DataFrame, n_words: int) -> DataFrame:
    """``terms`` of items with ``anchor``: where the rarest posted term of the passage that begins here stands, if any."""
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    passage = Window.partitionBy("entry").orderBy("at").rowsBetween(0, max(n_words - 2, 0))
    rarest = F.min(F.when(F.col("n").isNotNull(), F.struct("n", "at"))).over(passage)["at"]
    begins = F.col("at") + F.least("n_words", F.lit(n_words)) <= F.col("n_words")
    return terms.join(counts, "term", "left").withColumn("anchor", F.when(begins, rarest)).drop("n")


def _occurrences(terms: DataFrame, postings: DataFrame, n_words: int, changed: int) -> DataFrame:
    """``text_key, entry, start, end, exact`` of each stretch of a text that consists of passages of an item."""
    anchors = terms.select("entry", F.col("anchor").alias("at")).distinct().join(terms.select("entry", "at", "term"), ["entry", "at"])
    reach = max(n_words - 2, 0)
    around = (
        anchors.withColumnRenamed("at", "place")
        .join(postings.select("text_key", "term", "at"), "term")
        .select("text_key", "entry", (F.col("at") - F.col("place")).alias("shift"), F.explode(F.sequence(F.col("place") - reach, F.col("place") + reach)).alias("place"))
        .distinct()
    )
    wanted = around.join(terms.withColumnRenamed("at", "place"), ["entry", "place"]).withColumn("at", F.col("shift") + F.col("place"))
    in_place = wanted.join(postings, ["text_key", "term", "at"], "left_semi")

    aligned = Window.partitionBy("text_key", "entry", "shift").orderBy("place")
    words = F.least("n_words", F.lit(n_words))
    pairs = F.greatest(words - 1, F.lit(1))
    seen = in_place.withColumn("seen", F.collect_list("place").over(aligned.rangeBetween(0, reach))).where("anchor IS NOT NULL")
    exact = F.size("seen") == pairs
    near = (
        (F.col("n_words") >= n_words)
        & (F.size("seen") >= pairs - 2 * changed)
        & (F.element_at("seen", -1) == F.col("place") + pairs - 1)
        & F.array_contains("seen", F.col("anchor"))
    )
    passages = seen.withColumn("exact", exact).where(exact | near)
    # Passages that begin at successive words are one stretch.
    run = F.col("place") - F.row_number().over(Window.partitionBy("text_key", "entry", "shift", "exact").orderBy("place"))
    return (
        passages.withColumn("run", run)
        .groupBy("text_key", "entry", "shift", "exact", "run")
        .agg(F.min("place").alias("low"), F.max(F.col("place") + words).alias("high"))
        .select("text_key", "entry", (F.col("shift") + F.col("low")).alias("start"), (F.col("shift") + F.col("high")).alias("end"), "exact")
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n_words: int = PASSAGE_WORDS, changed: int = MAX_CHANGED) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: each stretch that consists of benchmark passages, as item and span of words.

    A passage is ``n_words`` successive words of an item, or all words of a
    shorter item. Exact matches have all of them in order. Proximity matches
    have the passage's first, last and rarest pair of words in place, and no
    more pairs missing than ``changed`` replaced words break. Words are runs of
    letters and digits, lower-cased in ASCII.

    Copies of a text are indexed once. Null texts have no words, items without
    words match nothing, an item given twice counts under its id, and columns of
    ``docs`` named like a result are replaced.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).distinct()
    items = items.withColumn("entry", F.unhex(F.md5(F.to_json(F.struct("item", "text")).cast("binary"))))
    terms = stored(_postings(items, "entry"), "benchmark-terms")
    text_key = F.unhex(F.md5(F.col("text").cast("binary")))
    texts = docs.select(text_key.alias("text_key"), "text")
    postings = stored(_postings(texts, "text_key", term_filter(terms)).select("text_key", "term", "at").distinct(), "postings")
    found = _occurrences(stored(_with_anchors(terms, postings, n_words), "benchmark-anchors"), postings, n_words, changed)
    named = found.join(items.select("entry", "item"), "entry")
    matches = named.groupBy("text_key").agg(F.collect_list(F.struct("item", "start", "end", "exact")).alias("matches"))

    rows = _with_word_counts(docs.drop("n_words", "matches")).withColumn("_key", text_key)
    joined = rows.join(stored(matches, "matches").withColumnRenamed("text_key", "_found"), F.col("_key") == F.col("_found"), "left")
    none = F.array().cast(matches.schema["matches"].dataType)
    return joined.withColumn("matches", F.coalesce("matches", none)).drop("_key", "_found")


def contamination(found: DataFrame) -> DataFrame:
    """``found`` of ``find_benchmark_passages`` with ``n_hit, items, near_items``: words inside exact matches, and the items matched."""
    exact = F.filter("matches", lambda m: m["exact"])
    spans = F.array_sort(F.transform(exact, lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))

    def cover(a, m):
        return F.struct((a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(a["to"], m["start"]))).alias("n"), F.greatest(a["to"], m["end"]).alias("to"))

    return (
        found.withColumn("n_hit", F.aggregate(spans, start, cover, lambda a: a["n"]))
        .withColumn("items", F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item"]))))
        .withColumn("near_items", F.array_except(F.transform("matches", lambda m: m["item"]), "items"))
    )


def decontaminate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
