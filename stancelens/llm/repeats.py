"""Bring equal passages of a corpus together, for the two ways to remove repeats.

A passage is a window of a fixed number of units (words or bytes). Its
minimizer, the least hash among the short runs of units inside it, depends on
the passage alone, so equal passages have equal minimizers wherever they stand.
Neighbouring windows with one minimizer form a stretch. Only stretches whose
minimizer occurs again anywhere can hold repeats; these are gathered by
minimizer, equal stretches once, and an index over each group finds the equal
windows. A group too large for one task is cut anew with a longer run of units,
which tells more of its windows apart. The longest run is a whole window, so
windows that share it are equal and are counted instead of indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.arrays import span_hashes, text_slices, window_minima
from stancelens.session import fresh_dir

# Text of the groups that one index holds at once.
INDEX_BYTES = 1 << 19
# Text of large groups that is cut anew at once; a cut can give a passage of its own for each unit.
RECUT_BYTES = 1 << 16


class Pieces(NamedTuple):
    """Texts cut into units: a hash and a byte span for each, and the first unit of each text (one more at the end)."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


class Passage(NamedTuple):
    """What counts as a repeat."""

    window: int
    runs: tuple[int, ...]  # units of the runs behind a minimizer; each next one for groups that were too large, the last a whole window
    clean: Callable[[bytes], bytes]  # the text to search
    cut: Callable[[np.ndarray, np.ndarray], Pieces]
    # Finds equal windows: (stretches, their occurrences, their least documents) -> (stretch, start, stop, least document).
    index: Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def stretches(pieces: Pieces, window: int, run: int) -> tuple[np.ndarray, ...]:
    """``(row, start, stop, minimizer, again)``: maximal ranges of window starts with one minimizer.

    ``again`` marks ranges that go on beyond the first place of their
    minimizer. They hold it twice, so windows may repeat inside them.
    """
    n = len(pieces.codes)
    if n < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    at = np.arange(n - run + 1)
    hashes = span_hashes(pieces.codes, at, at + run)
    least = window_minima(hashes, window - run + 1)
    row = np.repeat(np.arange(len(pieces.first) - 1), np.diff(pieces.first))[: len(least)]
    whole = np.arange(len(least)) + window <= pieces.first[row + 1]
    opens = whole.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    start = np.flatnonzero(opens)
    ends = np.flatnonzero(opens | ~whole)
    after = np.searchsorted(ends, start, side="right")
    stop = np.append(ends, len(least))[after]
    passed = np.flatnonzero((hashes[: len(least) - 1] == least[:-1]) & whole[:-1] & ~opens[1:] & whole[1:])
    again = np.searchsorted(passed, stop) > np.searchsorted(passed, start)
    return row[start], start, stop, least[start], again


def window_runs(owner: np.ndarray, place: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring windows of one owner with equal values to ``(owner, start, stop, value)``."""
    if len(owner) == 0:
        return owner, place, place, value
    opens = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1) | (value[1:] != value[:-1]))
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], place[first], place[last] + 1, value[first]


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def packed_texts(docs: DataFrame, clean: Callable[[bytes], bytes]) -> DataFrame:
    """``doc_id, row_key, packed``: the cleaned texts, compressed for the shuffles to come."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for rows, data, ends in text_slices(batches):
            raw = data.tobytes()
            packed = [squeeze(clean(raw[a:b])) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield _batch({"doc_id": rows.column("doc_id"), "row_key": rows.column("row_key"), "packed": pa.array(packed, pa.binary())})

    return docs.mapInArrow(pack, "doc_id long, row_key long, packed binary")


def unpacked(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[list[bytes], list[list]]]:
    """Texts of packed rows with other columns as lists, in pieces of bounded size."""
    expand = zstandard.ZstdDecompressor().decompress
    texts, others, size = [], [], 0
    for batch in batches:
        for packed, *rest in zip(*[batch.column(c).to_pylist() for c in ("packed", *names)]):
            texts.append(expand(packed))
            others.append(rest)
            size += len(texts[-1])
            if size >= INDEX_BYTES:
                yield texts, [list(c) for c in zip(*others)]
                texts, others, size = [], [], 0
    if texts:
        yield texts, [list(c) for c in zip(*others)]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _shared_minimizers(docs: DataFrame, passage: Passage) -> DataFrame:
    """``row_key, shared``: the minimizers of each document that occur more than once in the corpus."""

    def minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            raw = data.tobytes()
            texts = [passage.clean(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            row, _, _, least, again = stretches(passage.cut(*joined(texts)), passage.window, passage.runs[0])
            row, least = np.repeat(row, 1 + again), np.repeat(least, 1 + again)
            offsets = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32))
            yield _batch({"row_key": rows.column("row_key"), "found": pa.ListArray.from_arrays(offsets, pa.array(least.view(np.int64)))})

    path = fresh_dir(docs.sparkSession, "minimizers")
    docs.mapInArrow(minimizers, "row_key long, found array<long>").where(F.size("found") > 0).write.parquet(path)
    each = docs.sparkSession.read.schema("row_key long, found array<long>").parquet(path).select("row_key", F.explode("found").alias("minimizer"))
    again = each.groupBy("minimizer").agg(F.count("*").alias("n")).where("n > 1").select("minimizer")
    return each.join(again, "minimizer").groupBy("row_key").agg(F.collect_set("minimizer").alias("shared"))


_STRETCH = "owner long, doc_id long, start long, minimizer long, content binary, n long"
_EQUAL = "owner long, doc_id long, start long, stop long, minimizer long, n long"


def _cut_out(texts: list[bytes], passage: Passage, run: int, wanted: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Row, first and last (exclusive) window, minimizer and text of the stretches; ``wanted`` lists each row's minimizers to keep."""
    data, ends = joined(texts)
    pieces = passage.cut(data, ends)
    row, start, stop, least, _ = stretches(pieces, passage.window, run)
    least = least.view(np.int64)
    if wanted is not None:
        # A minimizer that only another row of this piece shares with the corpus is shared by this one too.
        keep = np.isin(least, np.concatenate([np.asarray(w, np.int64) for w in wanted]))
        row, start, stop, least = row[keep], start[keep], stop[keep], least[keep]
    raw = data.tobytes()
    a, b = pieces.start[start], pieces.end[stop + passage.window - 2]
    return row, start - pieces.first[row], stop - pieces.first[row], least, [raw[i:j] for i, j in zip(a.tolist(), b.tolist())]


def _resolve(found: DataFrame, passage: Passage, level: int = 0) -> DataFrame:
    """``owner, doc_id, spans``: the repeated windows of each owner of the stretches ``found``, with their least document."""
    spark = found.sparkSession
    path = fresh_dir(spark, "stretches")
    found.write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(_STRETCH).parquet(path).withColumn("content_key", F.xxhash64("content"))
    distinct = found.groupBy("minimizer", "content_key", "content").agg(F.sum("n").alias("n"), F.min("doc_id").alias("least"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["minimizer", "content_key", "content", "n", "least"]
        rows = (r for b in batches for r in zip(*[b.column(c).to_pylist() for c in names]))
        held: list[tuple] = []
        size = 0
        for _, group in groupby(rows, key=lambda r: r[0]):
            own, own_size, too_large = [], 0, False
            for r in group:
                own.append(r)
                own_size += len(r[2])
                if own_size > INDEX_BYTES:
                    too_large = True
                    yield later(own)
                    own, own_size = [], 0
            if too_large:
                if own:
                    yield later(own)
                continue
            if held and size + own_size > INDEX_BYTES:
                yield spans_of(held)
                held, size = [], 0
            held += own
            size += own_size
        if held:
            yield spans_of(held)

    def later(rows: list[tuple]) -> pa.RecordBatch:
        return result(rows, [None] * len(rows), [(r[2], r[3], r[4]) for r in rows])

    def spans_of(rows: list[tuple]) -> pa.RecordBatch:
        least = np.array([np.iinfo(np.int64).max if r[4] is None else r[4] for r in rows])
        owner, start, stop, value = passage.index([r[2] for r in rows], np.array([r[3] for r in rows]), least)
        spans: dict[int, list] = {}
        for i, *span in zip(owner.tolist(), start.tolist(), stop.tolist(), value.tolist()):
            spans.setdefault(i, []).append(dict(zip(("start", "stop", "least"), span)))
        return result([rows[i] for i in spans], list(spans.values()), [(None, None, None)] * len(spans))

    def result(rows: list[tuple], spans: list, rest: list[tuple]) -> pa.RecordBatch:
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("least", pa.int64())]))
        return _batch(
            {
                "minimizer": pa.array([r[0] for r in rows], pa.int64()),
                "content_key": pa.array([r[1] for r in rows], pa.int64()),
                "spans": pa.array(spans, span),
                "content": pa.array([r[0] for r in rest], pa.binary()),
                "n": pa.array([r[1] for r in rest], pa.int64()),
                "least": pa.array([r[2] for r in rest], pa.int64()),
            }
        )

    span = "array<struct<start: long, stop: long, least: long>>"
    schema = f"minimizer long, content_key long, spans {span}, content binary, n long, least long"
    marked = distinct.repartition("minimizer").sortWithinPartitions("minimizer").mapInArrow(search, schema)
    path = fresh_dir(spark, "spans")
    marked.write.parquet(path)
    marked = spark.read.schema(schema).parquet(path)
    spans = marked.where(F.col("spans").isNotNull()).select("minimizer", "content_key", "spans")
    large = marked.where(F.col("spans").isNull())
    if not large.isEmpty():
        spans = spans.unionByName(_resolve_large(large, passage, level + 1))
    places = found.select("owner", "doc_id", "start", "minimizer", "content_key")
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop"), s["least"].alias("least")))
    return places.join(spans, ["minimizer", "content_key"]).select("owner", "doc_id", moved.alias("spans"))


def _count_equal(found: DataFrame) -> DataFrame:
    """``owner, spans`` of the stretches ``found``, in which windows with one minimizer are equal."""
    path = fresh_dir(found.sparkSession, "equal")
    found.write.parquet(path)
    found = found.sparkSession.read.schema(_EQUAL).parquet(path)
    least = F.coalesce(F.min("doc_id"), F.lit(np.iinfo(np.int64).max)).alias("least")
    several = found.groupBy("minimizer").agg(F.sum(F.expr("n * (stop - start)")).alias("windows"), least).where("windows > 1")
    # Stored, so that the join can split a minimizer with very many stretches.
    path = fresh_dir(found.sparkSession, "several")
    several.write.parquet(path)
    several = found.sparkSession.read.schema("minimizer long, windows long, least long").parquet(path)
    return found.join(several, "minimizer").select("owner", F.array(F.struct("start", "stop", "least")).alias("spans"))


def _resolve_large(large: DataFrame, passage: Passage, level: int) -> DataFrame:
    """Spans of stretches whose group was too large, by cutting them anew with longer runs."""
    is_last = level + 1 == len(passage.runs)

    def recut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([len(text) for text in batch.column("content").to_pylist()])
            cuts = [0, *(np.flatnonzero(np.diff(ends // RECUT_BYTES)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(first, last - first)
                owner, n, least, texts = [part.column(c).to_pylist() for c in ("owner", "n", "least", "content")]
                row, start, stop, minimizer, content = _cut_out(texts, passage, passage.runs[level], None)
                take = lambda values: pa.array([values[i] for i in row.tolist()], pa.int64())
                places = {"owner": take(owner), "doc_id": take(least), "start": pa.array(start)}
                if is_last:
                    yield _batch({**places, "stop": pa.array(stop), "minimizer": pa.array(minimizer), "n": take(n)})
                else:
                    yield _batch({**places, "minimizer": pa.array(minimizer), "content": pa.array(content, pa.binary()), "n": take(n)})

    named = large.withColumn("owner", F.xxhash64("minimizer", "content_key"))
    cut = named.select("owner", "n", "least", "content").mapInArrow(recut, _EQUAL if is_last else _STRETCH)
    parts = _count_equal(cut) if is_last else _resolve(cut, passage, level)
    whole = parts.groupBy("owner").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return named.select("owner", "minimizer", "content_key").join(whole, "owner").select("minimizer", "content_key", "spans")


def repeated_windows(docs: DataFrame, passage: Passage) -> DataFrame:
    """``doc_id, row_key, packed, spans`` of every document.

    ``spans`` holds the windows that occur more than once, as ranges of their
    first units, each with the least id of a document where they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = packed_texts(rows, passage.clean)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, (keys, ids, shared) in unpacked(batches, ["row_key", "doc_id", "shared"]):
            row, start, _, minimizer, content = _cut_out(pieces, passage, passage.runs[0], shared)
            take = lambda values: pa.array([values[i] for i in row.tolist()], pa.int64())
            yield _batch(
                {
                    "owner": take(keys), "doc_id": take(ids), "start": pa.array(start), "minimizer": pa.array(minimizer),
                    "content": pa.array(content, pa.binary()), "n": pa.array(np.ones(len(row), np.int64)),
                }
            )

    found = texts.join(_shared_minimizers(rows, passage), "row_key").mapInArrow(cut, _STRETCH)
    # Repeated rows have one key and the same spans.
    spans = _resolve(found, passage).groupBy(F.col("owner").alias("row_key")).agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return texts.join(spans, "row_key", "left")
