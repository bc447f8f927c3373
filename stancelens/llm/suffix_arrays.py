"""Remove every 200-byte passage that occurs more than once, with a Burrows-Wheeler transform.

The transform of a text lists, in the order of its suffixes, the byte before
each. Extending a string to the left then maps its range of suffixes to smaller
ranges. Breadth-first extension meets the ends of ranges in order of the common
prefix of the suffixes on both sides, shortest first. It stops at the wanted
length, so suffixes that no end has parted by then start with equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import byte_codes, ranges
from stancelens.llm.repeats import Passage, Pieces, joined, repeated_windows, unpacked, window_runs
from stancelens.sources.tables import read_table

WINDOW_BYTES = 200
# Bytes of the first sorting key, which then doubles; range ends up to SEED bytes deep come from the keys.
KEY_BYTES = 5
SEED = 4 * KEY_BYTES


def _bytes(data: np.ndarray, ends: np.ndarray) -> Pieces:
    place = np.arange(len(data))
    return Pieces(byte_codes(data), place, place + 1, ends)


def _ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their keys (ties by position), and the dense rank of each position."""
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    order = packed & ((1 << bits) - 1)
    packed >>= bits
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.append(False, packed[1:] != packed[:-1]))
    return order, rank


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` of the position ``by`` further on, plus one; 0 beyond the end."""
    moved = np.zeros_like(values)
    moved[: max(len(values) - by, 0)] = values[by:] + 1
    return moved


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes at least, and the ranks by ``SEED // 2`` and ``SEED`` bytes."""
    bits = max(int(len(data)).bit_length(), 1)
    if 3 * bits > 63:
        raise ValueError(f"{len(data)} bytes are too many for one index")
    keys = np.zeros(len(data), np.int64)
    for i in range(KEY_BYTES):
        keys = (keys << 8) | (_ahead(data.astype(np.int64), i) - 1).clip(0)
    ranks, length = {}, KEY_BYTES
    order, rank = _ranked(_ranked(keys, bits)[1] if KEY_BYTES * 8 + bits <= 63 else keys, bits)
    while length < depth:
        order, rank = _ranked((rank << bits) | _ahead(rank, length), bits)
        length *= 2
        if length in (SEED // 2, SEED):
            ranks[length] = rank
    return order, ranks[SEED // 2], ranks[SEED]


def passage_classes(data: np.ndarray, depth: int) -> np.ndarray:
    """A number for each position, equal for positions whose next ``depth`` bytes are equal."""
    n = len(data)
    order, half, seed = suffix_order(data, depth + 1)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    bits = int(n).bit_length()
    # parted[i]: the suffixes i - 1 and i have a common prefix shorter than the strings extended so far.
    parted = np.ones(n + 1, bool)
    before, after = order[:-1], order[1:]
    parted[1:n] = seed[before] != seed[after]
    # Start with the strings of SEED bytes whose range ends at a common prefix of just one byte less.
    shifted = np.append(half, np.full(SEED, -1))[SEED // 2 - 1 :]
    just = np.append(parted[1:n] & (half[before] == half[after]) & (shifted[before] == shifted[after]), False)
    del half, seed, shifted, before, after
    edges = np.flatnonzero(parted)
    low, high = edges[:-1][just[edges[1:] - 1]], edges[1:][just[edges[1:] - 1]]
    for _ in range(SEED, depth):
        if len(low) == 0:
            break
        # Every suffix of a range, moved one byte to the left; suffixes of one longer string stay neighbours.
        string = np.repeat(np.arange(len(low)), high - low)
        left = order[ranges(low, high - low)] - 1
        moved = np.sort((place[left[left >= 0]] << bits) | string[left >= 0])
        at, string = moved >> bits, moved & ((1 << bits) - 1)
        if len(at) == 0:
            break
        ends = parted[at + 1]
        ends[:-1] |= (at[1:] != at[:-1] + 1) | (string[1:] != string[:-1])
        ends[-1] = True
        last = np.flatnonzero(ends)
        first = np.append(0, last[:-1] + 1)
        fresh = ~parted[at[last] + 1]
        low, high = at[first[fresh]], at[last[fresh]] + 1
        parted[high] = True
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(parted[:-1]) - 1
    return classes


def equal_windows(contents: list[bytes], n: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur more than once in the stretches, each stretch counted ``n`` times."""
    data, ends = joined(contents)
    windows = np.diff(ends) - WINDOW_BYTES + 1
    places, owner = ranges(ends[:-1], windows), np.repeat(np.arange(len(contents)), windows)
    classes = passage_classes(data, WINDOW_BYTES)[places]
    several = np.bincount(classes, weights=n[owner])[classes] > 1
    owner, places = owner[several], places[several]
    return window_runs(owner, places - ends[owner], np.zeros(len(owner), np.int64))


PASSAGE = Passage(WINDOW_BYTES, (64, 160, WINDOW_BYTES), bytes, _bytes, equal_windows)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: texts as bytes without passages that occur anywhere else.

    A passage is any run of ``WINDOW_BYTES`` bytes of one text. All its
    occurrences go, the first one too and also those that overlap in one text.
    ``kept`` may end in the middle of a character. Null texts are empty;
    repeated rows count as several texts. Other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, (ids, spans) in unpacked(batches, ["doc_id", "spans"]):
            kept, removed, runs = [], [], []
            for text, own in zip(texts, spans):
                parts, end, gone, count = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"] + WINDOW_BYTES - 1) for s in own or ()):
                    if start > end or count == 0:
                        parts.append(text[end:start])
                        count += 1
                    gone += max(0, stop - max(start, end))
                    end = max(end, stop)
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(gone)
                runs.append(count)
            columns = [pa.array(ids, pa.int64()), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (map(len, texts), removed, runs)]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = repeated_windows(docs, PASSAGE).select("doc_id", "packed", "spans")
    return found.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere, as counts and a checksum."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
