"""Join documents whose sets of five-word shingles are alike, with MinHash banding.

Every distinct set gets a MinHash signature, cut into one prefix per tree. The
prefixes have one length, the longest with which pairs at the threshold meet in
some tree with the wanted recall. Sets that share a prefix are then compared
exactly. A pair counts in the first tree where it meets, so
links are counted once without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import byte_codes, mix, span_hashes, text_slices, word_spans
from stancelens.operators.graph import connected_components
from stancelens.operators.skew import attach_by_key
from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 14
MAX_DEPTH = 12
RECALL = 0.999
# Sets that one task compares with one another; a larger group is split into pairs of blocks.
BLOCK_SETS = 500
# Stands for the id of documents without one; larger than all others.
NO_ID = np.iinfo(np.int64).max
# Shingles whose occurrences are multiplied at once.
BLOCK_COLUMNS = 4096


def matched_depth(threshold: float, trees: int = TREES, recall: float = RECALL, depth: int = MAX_DEPTH) -> int:
    """The longest prefix with which pairs at ``threshold`` share one in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(data: np.ndarray, ends: np.ndarray, n_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each row as hashes; a row with fewer words is one shingle, one with none has none."""
    start, end, first = word_spans(data, ends)
    words = span_hashes(byte_codes(data), start, end)
    codes = np.zeros(len(words), np.uint64)
    for i in range(min(n_words, len(words))):
        codes[: len(words) - i] = codes[: len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:]
    codes = mix(codes)
    whole = span_hashes(words, first[:-1], first[1:])
    found = []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= n_words:
            own = np.sort(codes[a : b - n_words + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            found.append(whole[i : i + 1] if b > a else codes[:0])
    return found


def tree_keys(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """For each set, a hash of its signature's prefix in every tree."""
    full = [s for s in sets if len(s)]
    keys = np.zeros((len(sets), trees), np.int64)
    if full:
        values = np.concatenate(full)
        starts = np.cumsum([0, *map(len, full[:-1])])
        factors = np.random.default_rng(7).integers(1, 2**63, (trees, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for t in range(trees):
            key = np.full(len(full), t, np.uint64)
            for d in range(depth):
                key = mix(key + np.minimum.reduceat(values * factors[t, d], starts))
            keys[[len(s) > 0 for s in sets], t] = key.view(np.int64)
    return keys


def _signed(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """``doc_id, text_key, set_id, tree_keys`` of every document; ``set_id`` is null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            sets = shingles(data, ends)
            keys = tree_keys(sets, trees, depth)
            ids = [(s.sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).tobytes()) if len(s) else None for s in sets]
            offsets = pa.array(np.arange(0, keys.size + 1, trees, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                names=["doc_id", "text_key", "set_id", "tree_keys"],
            )

    return docs.mapInArrow(sign, "doc_id long, text_key long, set_id binary, tree_keys array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """One row per set and prefix that it shares with another set.

    Prefixes that hold the same sets in several trees are followed in the first
    of them only, which is where all their pairs meet first.
    """
    members = sets.select("set_id", "rep", "first_id", "copies", "tree_keys", F.posexplode("tree_keys").alias("tree", "key"))
    mark = F.xxhash64("set_id")
    shared = (
        members.groupBy("tree", "key")
        .agg(F.count("*").alias("n"), F.bit_xor(mark).alias("mark"), F.sum(mark.cast("decimal(38,0)")).alias("total"))
        .where("n > 1")
        .groupBy("n", "mark", "total")
        .agg(F.min(F.struct("tree", "key")).alias("at"))
        .select("n", "at.tree", "at.key")
    )
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int")
    return (
        members.join(shared, ["tree", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_id", "rep", "first_id", "copies", "tree_keys", "tree", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(fresh) - 1
    several = np.bincount(column)[column] > 1
    column, owner = np.cumsum(fresh[several]) - 1, owner[several]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [low, low + BLOCK_COLUMNS])
        part = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _links(keys: np.ndarray, sets: list[np.ndarray], own: np.ndarray, across: bool, tree: int, threshold: float) -> np.ndarray:
    """Which two sets are alike and meet in this tree first; of two different blocks, only pairs across them count."""
    size = np.array([len(s) for s in sets])
    both = common_shingles(sets)
    alike = both * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-6
    np.fill_diagonal(alike, False)
    if across:
        alike &= own[:, None] != own[None, :]
    for earlier in range(tree):
        alike &= keys[:, None, earlier] != keys[None, :, earlier]
    return alike


def _verify(candidates: DataFrame, threshold: float) -> DataFrame:
    """``set_id, root, n_links, least`` for each set and group of candidates in which it has links.

    ``least`` is the smallest id among the documents that it is linked with there.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, data, ends in text_slices(batches):
            columns = [rows.column(c).to_pylist() for c in ("tree", "key", "low", "high", "set_id", "own", "copies", "tree_keys", "first_id")]
            yield from zip(*columns, shingles(data, ends))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, _, low, high), rows in groupby(rows_of(batches), key=lambda r: r[:4]):
            members = list({r[4]: r[4:] for r in rows}.values())
            if len(members) < 2:
                continue
            ids, own, copies, keys, first, sets = zip(*members)
            alike = _links(np.array(keys), list(sets), np.array(own), low != high, tree, threshold)
            linked = alike.any(axis=1)
            if not linked.any():
                continue
            root, before = np.arange(len(ids)), None
            while before is None or (root != before).any():
                before, root = root, np.minimum(root, np.where(alike, root[None, :], len(ids)).min(axis=1))
            count = alike @ np.array(copies)
            least = np.where(alike, np.array([NO_ID if i is None else i for i in first])[None, :], NO_ID).min(axis=1)
            at = np.flatnonzero(linked).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in at], pa.binary()), pa.array([ids[root[i]] for i in at], pa.binary()), pa.array(count[linked]), pa.array(least[linked])],
                names=["set_id", "root", "n_links", "least"],
            )

    group = ["tree", "key", "low", "high"]
    dealt = candidates.repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(compare, "set_id binary, root binary, n_links long, least long")


def _linked_sets(docs: DataFrame, threshold: float, trees: int, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their set, the distinct sets, and ``_verify``'s rows about sets with links; all of them stored."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = _signed(texts, trees, matched_depth(threshold, trees, recall)).checkpoint()
    sets = (
        signed.where(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("rep"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("tree_keys").alias("tree_keys"))
        .checkpoint()
    )
    candidates = _candidates(sets).alias("c").join(
        texts.alias("t"), F.expr("c.rep.doc_id <=> t.doc_id AND c.rep.text_key = t.text_key")
    )
    return signed.drop("tree_keys"), sets.drop("tree_keys", "rep"), _verify(candidates.select("c.*", "text"), threshold).checkpoint()


def join_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` of every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    ``threshold`` or more; ``n_links`` counts a document's links, copies
    included, and ``class_id`` is the least id among all documents that links
    connect. Documents without words (null and empty texts among them) have no
    links and their own id as class. Repeated rows are linked like copies.
    Other columns are ignored.
    """
    signed, sets, found = _linked_sets(docs, threshold, trees, recall)
    groups = connected_components(found, "set_id", "root").withColumnRenamed("node", "set_id")
    least = groups.join(sets, "set_id").groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = groups.join(least, "component").select("set_id", "class_id")
    links = found.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classes = sets.join(linked, "set_id", "left").join(links, "set_id", "left").select(
        "set_id",
        F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    named = attach_by_key(signed, classes.checkpoint(), "set_id", spread_by="doc_id")
    return named.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def find_spare_copies(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``doc_id, text_key`` of documents to leave out so that no two linked ones stay.

    Each of them is linked to a document that stays, so a chain of small edits
    keeps every text that differs enough from the others kept. A document stays
    if its id is the smallest among those linked with it, and then these go.
    What is left undecided is joined anew, until nothing is. ``text_key`` is
    the ``xxhash64`` of the text. Documents without words or without an id stay.
    """
    spare, rest = None, docs.select("doc_id", "text")
    while True:
        signed, sets, found = _linked_sets(rest, threshold, trees, recall)
        least = found.groupBy("set_id").agg(F.min("least").alias("least"))
        own = F.coalesce("first_id", F.lit(int(NO_ID)))
        judged = sets.join(least, "set_id", "left").withColumn("stays", F.coalesce(own <= F.col("least"), F.lit(True))).checkpoint()
        heads = judged.where("stays AND least IS NOT NULL").select(F.col("first_id").alias("least"), F.lit(True).alias("head_stays")).distinct()
        decided = attach_by_key(judged, heads.checkpoint(), "least", spread_by="set_id")
        decided = decided.select("set_id", "first_id", "stays", (F.col("stays") | F.coalesce("head_stays", F.lit(False))).alias("known")).checkpoint()
        of_docs = attach_by_key(signed, decided, "set_id", spread_by="doc_id").where("doc_id IS NOT NULL").checkpoint()
        goes = of_docs.where("known AND NOT (stays AND doc_id = first_id)").select("doc_id", "text_key")
        spare = goes if spare is None else spare.union(goes)
        open_ids = of_docs.where("NOT known").select("doc_id", F.col("text_key").alias("key")).distinct()
        if open_ids.isEmpty():
            return spare
        rest = rest.withColumn("key", F.xxhash64("text")).join(open_ids, ["doc_id", "key"], "left_semi").select("doc_id", "text").checkpoint()


def join_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return join_near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
