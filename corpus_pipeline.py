"""From raw documents to shuffled training shards, one operation of ``stancelens.llm`` per stage.

Each stage gets the documents that the one before kept, as written to and read
again from Parquet, and returns them with the same columns. The last stage adds
``shard`` and ``slot``. Operations see only the columns that they need, so the
documents may have further columns of any name.

Null and empty texts pass all stages but the source mix, which takes words and
has none to take from them. Repeated rows count as copies. An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.decontamination import PASSAGE_WORDS, find_benchmark_passages
from stancelens.llm.mixing import take_copies
from stancelens.llm.near_duplicates import find_spare_copies
from stancelens.llm.quality import fit_quality_model, rate_quality, read_people_labels
from stancelens.llm.sharding import shard_documents
from stancelens.session import fresh_dir
from stancelens.sources.tables import read_table


# Columns that operations read.
NEEDED = ("doc_id", "text", "source")


def shielded(docs: DataFrame) -> DataFrame:
    """The needed columns of ``docs``, null where missing, and all others inside one column ``others``."""
    needed = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in NEEDED]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in NEEDED]
    return docs.select(*needed, F.struct(*others or [F.lit(None).alias("none")]).alias("others"))


def _columns_of(docs: DataFrame) -> list[Column]:
    return [F.col(c) if c in NEEDED else F.col("others").getField(c).alias(c) for c in docs.columns]


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows``, which were ``shielded``, with the columns of ``docs``."""
    return rows.select(*_columns_of(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    model = fit_quality_model(docs.select("doc_id", "text"), read_people_labels(spark, data_dir))
    return restored(rate_quality(shielded(docs), model).where("accepted"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are near duplicates of one that stays, which has a smaller id.

    Rows that repeat an id and its text count as one. Documents without an id can't be told apart and stay.
    """
    keyed = shielded(docs).withColumn("text_key", F.xxhash64("text"))
    kept = keyed.join(find_spare_copies(docs), ["doc_id", "text_key"], "left_anti")
    repeated = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text_key"])
    return restored(repeated.unionByName(kept.where("doc_id IS NULL")), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a whole passage of a benchmark item.

    Items shorter than a passage are no ground to drop a document: their few words can stand anywhere.
    """
    found = find_benchmark_passages(shielded(docs), read_table(spark, data_dir, "benchmark"))
    whole = F.exists("matches", lambda m: m["exact"] & (m["end"] - m["start"] >= PASSAGE_WORDS))
    return restored(found.where(~whole), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    return restored(take_copies(shielded(docs)), docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards; columns ``shard`` and ``slot`` of the documents are replaced."""
    kept = docs.drop("shard", "slot")
    dealt = shard_documents(shielded(kept))
    return dealt.select(*_columns_of(kept), "shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept under the checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
