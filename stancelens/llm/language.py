"""Identify the language of texts with naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import text_slices
from stancelens.sources.tables import read_table

ORDERS = (1, 2, 3)
N_BUCKETS = 1 << 16
# Labelled documents that the model learns from, about; more add cost, not accuracy.
MAX_TRAINING_ROWS = 20_000
# Added to every count, so that an n-gram unseen in a language does not rule it out.
SMOOTHING = 0.5
UNKNOWN = "und"

# Characters times languages that are scored at once.
CELLS = 1 << 24

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
_GAP = "  "


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probability: np.ndarray  # one row per bucket, one column per language
    orders: tuple[int, ...] = ORDERS


def _lower_texts(data: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace").lower() + _GAP for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def has_letter(text: str) -> bool:
    """Signs such as ½ or ② are numbers, not letters."""
    return any(m.group().isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def _ngram_buckets(texts: list[str], n_buckets: int, orders: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """First character of each text, and for every order the bucket of the n-gram that starts at each character."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    found, code = [], np.zeros(len(chars), np.uint64)
    for k in range(max(orders)):
        shifted = np.concatenate([chars[k:], np.zeros(min(k, len(chars)), np.uint64)])
        code = code * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(k + 1)
        if k + 1 in orders:
            spread = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((spread >> np.uint64(32)).astype(np.int64) % n_buckets)
    return np.cumsum(lengths) - lengths, found


def _log_likelihoods(weights: np.ndarray, first: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    """The sum of the n-grams' log-probabilities for every text, which begins at ``first``, and language."""
    fit = np.zeros((len(first), weights.shape[1]))
    step = max(1, CELLS // weights.shape[1])
    for low in range(0, len(grams[0]), step):
        each = weights[grams[0][low : low + step]]
        for buckets in grams[1:]:
            each += weights[buckets[low : low + step]]
        a, b = np.searchsorted(first, low, side="right") - 1, np.searchsorted(first, low + len(each))
        fit[a:b] += np.add.reduceat(each, np.maximum(first[a:b] - low, 0), axis=0, dtype=np.float64)
    return fit


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_buckets: int = N_BUCKETS,
    orders: tuple[int, ...] = ORDERS,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of rows that have both.

    Above ``max_rows`` such rows, a hash of the text picks about that many.
    Tasks add up their n-gram counts before the shuffle, and the driver gets
    one number per language and bucket. Without a labelled row the model knows
    no language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", F.col("lang").cast("string").alias("lang"))
    n_rows = labelled.count()
    if n_rows > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, data, ends in text_slices(batches):
            texts, by_lang = _lower_texts(data, ends), {}
            for text, lang in zip(texts, rows.column("lang").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                total = sums.setdefault(lang, np.zeros(n_buckets, np.int64))
                for buckets in _ngram_buckets(own, n_buckets, orders)[1]:
                    total += np.bincount(buckets, minlength=n_buckets)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "bucket": pa.array(seen), "n": pa.array(total[seen])})

    counts = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((n_buckets, len(languages)), SMOOTHING)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), orders)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the prediction's posterior probability.

    Whole texts are scored. A text that is null or has no letter gets ``und``
    and 0. Equal texts get equal results. Columns of ``docs`` named like a
    result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, orders = shared.value
        for rows, data, ends in text_slices(batches, "_text"):
            texts = _lower_texts(data, ends)
            known = np.array([bool(languages) and has_letter(t) for t in texts])
            best, sure = np.full(len(texts), -1), np.zeros(len(texts))
            if known.any():
                first, grams = _ngram_buckets(texts, len(weights), orders)
                fit = _log_likelihoods(weights, first, grams)
                share = np.exp(fit - fit.max(axis=1, keepdims=True))
                best = np.where(known, fit.argmax(axis=1), -1)
                sure = np.where(known, 1 / share.sum(axis=1), 0.0)
            found = pa.array([languages[i] if i >= 0 else UNKNOWN for i in best.tolist()], pa.string())
            columns = [rows.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, found, pa.array(sure)], names=[*names, "lang_pred", "score"])

    given = docs.select(*[F.col(f"`{c}`") for c in names], F.col("text").alias("_text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in names]).schema.add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(score, schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by a checksum of their id, on which predictions can be judged."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
