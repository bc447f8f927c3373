"""Remove passages of 50 words that an earlier document has, with prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import byte_codes, ranges, span_hashes, word_spans
from stancelens.llm.repeats import Passage, Pieces, joined, repeated_windows, unpacked, window_runs
from stancelens.sources.tables import read_table

WINDOW_WORDS = 50
# Suffixes of the subtrees that are built at once.
TREE_SUFFIXES = 1 << 14


def _words(data: np.ndarray, ends: np.ndarray) -> Pieces:
    start, end, first = word_spans(data, ends)
    return Pieces(span_hashes(byte_codes(data), start, end), start, end, first)


def prefix_groups(terms: np.ndarray, suffixes: np.ndarray, size: int, depth: int) -> Iterator[np.ndarray]:
    """Split suffixes by prefixes, each just long enough that at most ``size`` share it; lone suffixes are left out.

    Yields whole groups together, up to about ``size`` suffixes at a time.
    """
    group = np.zeros(len(suffixes), np.int64)
    held: list[np.ndarray] = []
    for length in range(depth + 1):
        order = np.argsort(group, kind="stable")
        suffixes, group = suffixes[order], group[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(group)))
        done = (count <= size) | (length == depth)
        for a, n in zip(first[done & (count > 1)].tolist(), count[done & (count > 1)].tolist()):
            if held and sum(map(len, held)) + n > size:
                yield np.concatenate(held)
                held = []
            held.append(suffixes[a : a + n])
        rest = np.repeat(~done, count)
        suffixes = suffixes[rest]
        if len(suffixes) == 0:
            break
        _, group = np.unique(group[rest] * (int(terms.max()) + 1) + terms[suffixes + length], return_inverse=True)
    if held:
        yield np.concatenate(held)


def deep_nodes(terms: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of a suffix tree's leaves, and for each the number of its ancestor at ``depth``.

    The tree is held as its leaves and the length of the prefix that each
    shares with the one before; leaves between two shorter lengths than
    ``depth`` stand below one node of that depth.
    """
    labels = terms[suffixes[:, None] + np.arange(depth)].astype(">u4")
    order = np.argsort(labels.view(f"V{4 * depth}").ravel(), kind="stable")
    labels = labels[order]
    differs = labels[1:] != labels[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return suffixes[order], np.append(0, np.cumsum(shared < depth))


def equal_windows(contents: list[bytes], n: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur more than once in the stretches, with the least document that has them."""
    pieces = _words(*joined(contents))
    terms = np.unique(pieces.codes, return_inverse=True)[1]
    owner_of = np.repeat(np.arange(len(contents)), np.diff(pieces.first))
    suffixes = ranges(pieces.first[:-1], np.diff(pieces.first) - WINDOW_WORDS + 1)
    value = least[owner_of]
    again = n[owner_of] > 1  # a stretch that was found several times repeats all its windows
    again[np.setdiff1d(np.arange(len(terms)), suffixes, assume_unique=True)] = False
    for group in prefix_groups(terms, suffixes, TREE_SUFFIXES, WINDOW_WORDS):
        leaves, node = deep_nodes(terms, group, WINDOW_WORDS)
        start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        several = np.diff(np.append(start, len(node)))[node] > 1
        again[leaves[several]] = True
        value[leaves] = np.minimum.reduceat(value[leaves], start)[node]
    places = np.flatnonzero(again)
    owner = owner_of[places]
    return window_runs(owner, places - pieces.first[owner], value[places])


PASSAGE = Passage(WINDOW_WORDS, (10, 40, WINDOW_WORDS), lambda text: b" ".join(text.split()), _words, equal_windows)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without the passages that a document with a smaller id has too.

    A passage is ``WINDOW_WORDS`` consecutive words; all words it covers go.
    Passages are judged on the given texts, so the first document of each keeps
    it. Kept words are joined by one space. Null texts are empty, a null id
    counts as the largest, and rows with equal ids don't remove one another's
    passages. Other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, (ids, spans) in unpacked(batches, ["doc_id", "spans"]):
            kept, total, removed = [], [], []
            for text, doc_id, own in zip(texts, ids, spans):
                words = text.split(b" ") if text else []
                covered = np.zeros(len(words) + 1, np.int32)
                for s in own or ():
                    if s["least"] < (np.iinfo(np.int64).max if doc_id is None else doc_id):
                        covered[s["start"]] += 1
                        covered[s["stop"] + WINDOW_WORDS - 1] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else text)
                total.append(len(words))
                removed.append(int(gone.sum()))
            columns = [pa.array(ids, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    found = repeated_windows(docs, PASSAGE).select("doc_id", "packed", "spans")
    return found.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def remove_repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a checksum."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
