"""Fingerprints of texts made of their most improbable byte windows.

Each window of 32 bytes has an entropy, and entropies that are rare in the
corpus mark windows that are unlikely to occur in unrelated texts. The rarest
window of each neighbourhood becomes a feature, features go into Bloom filters,
and a new filter is chained on when one is full. Two fingerprints are as alike
as their filters share bits beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import SLICE_BYTES, byte_codes, span_hashes, text_slices, window_minima
from stancelens.sources.tables import read_table

WINDOW = 32
# A feature is the rarest window among those that start at most this many bytes away.
REACH = 16
LEVELS = 1024
FILTER_BITS = 2048
FEATURE_BITS = 5
FILTER_FEATURES = 160
# Neighbouring documents are compared in groups of about this many, and in no more than MAX_GROUPS groups.
GROUP_ROWS = 1000
MAX_GROUPS = 10_000

_LAST = np.uint64(2**64 - 1)
_COUNTS = np.arange(WINDOW + 1)
_SUMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1_000_000).astype(np.int64)
_GAINS = np.diff(_SUMS, prepend=0)  # what the n-th equal byte adds to a window's sum of n * log2(n)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window that starts at each byte, as an integer below ``LEVELS``; exact, whatever stands around it."""
    behind, ahead = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, min(WINDOW, len(data))):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        behind[shift:] += same
        ahead[:-shift] += same
    inside = np.cumsum(_GAINS[behind])
    inside[WINDOW:] -= np.cumsum(_GAINS[ahead])[:-WINDOW]
    return (_SUMS[-1] - inside[WINDOW - 1 :]) * (LEVELS - 1) // _SUMS[-1]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts that are not empty as one array, each filled up to a window, with start and number of windows of each text."""
    filled = [t.ljust(WINDOW, b"\0") if t else t for t in texts]
    lengths = np.fromiter(map(len, filled), np.int64, len(filled))
    return np.frombuffer(b"".join(filled), np.uint8), np.cumsum(lengths) - lengths, np.maximum(lengths - WINDOW + 1, 0)


def _is_window(size: int, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which positions start a window that lies inside one text."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count, -1)
    return np.cumsum(edges[:-1]) > 0


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how many windows of the whole corpus have it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for _, data, ends in text_slices(batches):
            if len(data) >= WINDOW:
                whole = _is_window(len(data), ends[:-1], np.maximum(np.diff(ends) - WINDOW + 1, 0))[: 1 - WINDOW]
                total += np.bincount(entropy_levels(data)[whole], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": pa.array(np.arange(LEVELS)), "n": pa.array(total)})

    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        totals[level] = n
    return np.argsort(np.argsort(totals, kind="stable")).astype(np.uint64)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one row of bits per filter; an empty text has none."""
    data, start, count = _joined(texts)
    if len(data) == 0:
        return [np.zeros((0, FILTER_BITS), np.float32) for _ in texts]
    place = np.arange(len(data) - WINDOW + 1)
    hashes = span_hashes(byte_codes(data), place, place + WINDOW)
    keys = (ranks[entropy_levels(data)] << np.uint64(48)) | (hashes >> np.uint64(16))
    keys[~_is_window(len(data), start, count)[: len(keys)]] = _LAST
    edge = np.full(REACH, _LAST)
    chosen = np.flatnonzero((window_minima(np.concatenate([edge, keys, edge]), 2 * REACH + 1) == keys) & (keys != _LAST))
    first = np.searchsorted(chosen, np.append(start, len(data)))
    n_features = np.diff(first)
    n_filters = -(-n_features // FILTER_FEATURES)
    offset = np.cumsum(n_filters) - n_filters
    own = np.repeat(offset, n_features) + (np.arange(len(chosen)) - np.repeat(first[:-1], n_features)) // FILTER_FEATURES
    bits = np.zeros((int(n_filters.sum()), FILTER_BITS), np.float32)
    for i in range(FEATURE_BITS):
        bits[own, ((hashes[chosen] >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    return [bits[a : a + n] for a, n in zip(offset.tolist(), n_filters.tolist())]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter fingerprint, the best share of common bits beyond chance, on average."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    size_a, size_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance, most = size_a * size_b / FILTER_BITS, np.minimum(size_a, size_b)
    shared = (a @ b.T - chance) / np.maximum(most - chance, 1e-9)
    return float(np.clip(shared.max(axis=1), 0, 1).mean())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(np.packbits(filters > 0, axis=1).tobytes()).decode()


def fingerprint_documents(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``docs`` with ``fingerprint``; equal texts have equal fingerprints, null and empty texts an empty one."""
    names = [c for c in docs.columns if c != "fingerprint"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches, "_text"):
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            found = pa.array([as_text(f) for f in fingerprints(texts, ranks)], pa.string())
            yield pa.RecordBatch.from_arrays([*[rows.column(i) for i in range(len(names))], found], names=[*names, "fingerprint"])

    kept = [F.col(f"`{c}`") for c in names]
    return docs.select(*kept, F.col("text").alias("_text")).mapInArrow(digest, docs.select(*kept).schema.add("fingerprint", "string"))


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Documents by descending id in sorted groups, ``_guest`` rows repeating the first document of the group that follows.

    So every document finds the one after it in its own group, the very last
    one the very first. Group borders are quantiles of the ids; only they and
    the largest id of each group reach the driver, ``MAX_GROUPS`` at most.
    """
    keyed = docs.select("doc_id", F.col("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_key"))
    n = keyed.count()
    n_groups = int(min(max(n // GROUP_ROWS, 1), MAX_GROUPS))
    shares = [i / n_groups for i in range(1, n_groups)] or [0.5]
    borders = np.unique(keyed.agg(F.percentile_approx("_key", shares, 10 * MAX_GROUPS)).first()[0] or [0])

    @F.pandas_udf("long")
    def group_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, key.to_numpy()))

    tops = sorted((r[0], r[1]) for r in keyed.select("_key").groupBy(group_of("_key").alias("g")).agg(F.max("_key")).collect())
    heads = np.array([top for _, top in tops])
    above = np.array([g for g, _ in tops[1:] + tops[:1]])

    @F.pandas_udf("array<long>")
    def groups_of(key: pd.Series) -> pd.Series:
        keys = key.to_numpy()
        own, at = np.searchsorted(borders, keys), np.minimum(np.searchsorted(heads, keys), len(heads) - 1)
        return pd.Series([[g, above[i]] if is_head else [g] for g, i, is_head in zip(own, at, heads[at] == keys)])

    placed = keyed.select("*", F.posexplode(groups_of("_key")).alias("_guest", "_group"))
    return placed.repartition("_group").sortWithinPartitions("_group", "_guest", F.desc("_key"), "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another text."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edit replaces a text's last third by the start of the next document by
    descending id. ``near_edited`` and ``near_next`` are the likeness of the
    document's fingerprint to that of its edited text and of the next document.
    Null texts are empty. Rows with equal ids follow each other in order of
    their texts, and a null id comes last. Other columns are ignored.
    """
    ranks = entropy_ranks(docs)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[1] for r in rows]
        pairs = [i for i in range(len(rows) - 1) if not rows[i][2]]
        changed = [edited(texts[i], texts[i + 1]).encode() for i in pairs]
        own = fingerprints([t.encode() for t in texts], ranks)
        after = fingerprints(changed, ranks)
        found = [
            (rows[i][0], len(texts[i]), hashlib.sha256(c).hexdigest(), as_text(own[i]), as_text(f), likeness(own[i], f), likeness(own[i], own[i + 1]))
            for i, c, f in zip(pairs, changed, after)
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*found) if found else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for rows, data, ends in text_slices(batches):
            raw = data.tobytes()
            for doc_id, guest, a, b in zip(
                rows.column("doc_id").to_pylist(), rows.column("_guest").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()
            ):
                held.append((doc_id, raw[a:b].decode("utf-8", "replace"), guest))
                size += b - a
                if size >= SLICE_BYTES // 2 and len(held) > 1:
                    yield compare(held)
                    held, size = held[-1:], 0
        if len(held) > 1:
            yield compare(held)

    return in_order_with_next(docs).select("doc_id", "text", "_guest").mapInArrow(stream, schema)


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with how alike they are."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
