"""Compress vectors to one byte per part with codebooks learned from all of them.

Components are integers, so a dimension takes few different values. Each batch
of vectors gets a dictionary of the values in each dimension. The squared
differences of every dictionary value to all codebook entries are tabulated
once, and the distance of a part is then a sum of table rows, gathered by the
dictionary codes of its components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_table

SCALE = 1024
PARTS = 4
# Entries of a codebook; an index fits into one byte.
ENTRIES = 256
ROUNDS = 4
# Integers beyond this are cut to it, so that sums of squared differences fit into 64 bits.
LIMIT = 1 << 24
# Vectors whose distances are summed up at once; their sums stay in the processor's cache.
STEP_ROWS = 512


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with each component x as the integer floor(``scale`` * x).

    Leaves out vectors that are null or empty, or that hold a null, NaN or
    infinite component.
    """
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int")
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    usable = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", finite), F.lit(False))
    return vectors.where(usable).select("vec_id", "label", F.transform("embedding", whole).alias("vector"))


def part_bounds(dimensions: int, parts: int = PARTS) -> list[tuple[int, int]]:
    """Start and end of consecutive parts of equal length, or as near to it as ``dimensions`` allows."""
    edges = [dimensions * i // parts for i in range(parts + 1)]
    return list(zip(edges[:-1], edges[1:]))


def nearest_entries(part: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry to each row of ``part``, the lower one of equals, and its squared distance."""
    top = max(int(np.abs(part).max(initial=0)), int(np.abs(codebook).max(initial=0)))
    kind = np.int32 if part.shape[1] * (2 * top) ** 2 < 2**31 else np.int64
    tables, codes = [], []
    for values, entries in zip(part.T, codebook.T):
        dictionary, code = np.unique(values, return_inverse=True)
        tables.append((dictionary[:, None].astype(kind) - entries[None, :].astype(kind)) ** 2)
        codes.append(code)
    index, error = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    gathered = np.empty((STEP_ROWS, len(codebook)), kind)
    for low in range(0, len(part), STEP_ROWS):
        to = min(low + STEP_ROWS, len(part))
        total = np.zeros((to - low, len(codebook)), kind)
        for table, code in zip(tables, codes):
            total += np.take(table, code[low:to], axis=0, out=gathered[: to - low], mode="clip")
        index[low:to] = total.argmin(axis=1)
        error[low:to] = total[np.arange(to - low), index[low:to]]
    return index, error


def _matrix(rows: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _moved(vectors: DataFrame, codebooks: list[np.ndarray], bounds: list[tuple[int, int]]) -> list[np.ndarray]:
    """One round: every entry becomes the mean of the parts assigned to it, rounded down; unused ones stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for rows in batches:
            matrix = _matrix(rows, bounds[-1][1])
            for (low, to), book, total in zip(bounds, codebooks, sums):
                index, _ = nearest_entries(matrix[:, low:to], book)
                order = np.argsort(index, kind="stable")
                used, first = np.unique(index[order], return_index=True)
                if len(used):
                    total[used, :-1] += np.add.reduceat(matrix[order, low:to].astype(np.int64), first, axis=0)
                total[:, -1] += np.bincount(index, minlength=len(book))
        for i, total in enumerate(sums):
            entry, place = np.nonzero(total)
            columns = [np.full(len(entry), i), entry, place, total[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "total"])

    partial = vectors.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long")
    sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    # A row per entry and component, however many vectors there are.
    for part, entry, place, total in partial.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
        sums[part][entry, place] = total
    return [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), book) for s, book in zip(sums, codebooks)]


def fit_codebooks(vectors: DataFrame, dimensions: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook per part from ``integer_vectors``, begun with the vectors of the least ids and moved ``rounds`` times."""
    bounds = part_bounds(dimensions, parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    codebooks = [start[:, low:to] for low, to in bounds]
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks, bounds)
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: the nearest entry of each part as two hex digits, and the squared distances' sum."""
    bounds = part_bounds(sum(book.shape[1] for book in codebooks), len(codebooks))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            matrix = _matrix(rows, bounds[-1][1])
            found = [nearest_entries(matrix[:, low:to], book) for (low, to), book in zip(bounds, codebooks)]
            code = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(error for _, error in found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in code]), pa.array(error, pa.int64())],
                names=["vec_id", "label", "code", "error"],
            )

    kinds = vectors.schema
    schema = f"vec_id {kinds['vec_id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, code string, error long"
    return vectors.mapInArrow(assign, schema)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error, label_error`` of every usable vector, and the codebooks.

    ``label_error`` is the sum of ``error`` over all vectors of the same label,
    null labels together, or null beyond 64 bits. Reads ``vec_id, embedding,
    label``; other columns are ignored. Vectors count as usable if
    ``integer_vectors`` keeps them and they are as long as the one of the least
    id. Repeated rows count each time, ties in distance go to the lower index,
    fewer vectors than ``entries`` give shorter codebooks, and an empty table
    gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    usable = integer_vectors(vectors)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    dimensions = first.n if first else parts
    usable = usable.where(F.size("vector") == dimensions).checkpoint()
    codebooks = fit_codebooks(usable, dimensions, parts, entries, rounds)
    coded = encode(usable, codebooks).checkpoint()
    # Stored, so that a label with very many vectors can be joined in several tasks.
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")).checkpoint()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "label", "code", "error", "label_error"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, with its error."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
