"""Tell texts fit for training from junk and abuse, with labels that no one has to be sure of.

Simple labellers vote on every document: does it look like a table, is it
shouted, does it insult? People's labels, where there are any, are one more
vote. Expectation-maximisation over the counts of all vote patterns estimates
how often each labeller is right, and so how likely a document with given votes
is to be rejected. These posteriors train a linear scorer over hashed words,
which then also recognises what the labellers' rules leave out. Documents that
people judged count more in it, but never replace the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stancelens.llm.arrays import LOWER, PLAIN_BYTES, byte_codes, mix, span_hashes, text_slices, word_spans
from stancelens.sources.tables import read_table

LABELLERS = ("symbols", "shouting", "table", "repetition", "insults")
INSULTS = (
    "clown disgusting dumb idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash ugly vermin worthless"
).split()
# Votes of people: how often they are taken to be right. It is set, not estimated, since they see what no rule covers.
PEOPLE_ACCURACY = 0.999
# How many other documents one that people judged counts as in training: others may hold abuse that no rule knows.
PEOPLE_WEIGHT = 10.0

# Share of the documents to reject, and of those to accept, that a labeller is expected to flag, and how many times as much
# as all documents that counts. Labellers that rarely flag the same text say little about their false alarms, so these
# stay near what is expected, while their hits are estimated.
EXPECTED = np.array([[0.2], [0.002]])
TRUST = np.array([[0.1], [30.0]])

N_BUCKETS = 1 << 18
PREFIXES = (4, 5)
# Documents that the scorer learns from, about.
MAX_TRAINING_ROWS = 12_000
TRAINING_STEPS = 60
LEARNING_RATE = 0.05
RIDGE = 1e-6
# Documents, as a share of those learned from, that a word needs before its counts outweigh the assumption that it says nothing.
SMOOTHING = 0.002
LEAST_EVIDENCE = 1.0
REJECT_FROM = 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`|~", np.uint8))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) < 0x5B)
_LETTER = _UPPER | ((np.arange(256) >= 0x61) & (np.arange(256) < 0x7B))


class QualityModel(NamedTuple):
    weights: np.ndarray  # of hashed words, then of the labellers
    bias: float
    accuracy: np.ndarray  # of each labeller: share of rejected, and of accepted documents that it flags


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([0, *[len(w.encode()) for w in words]])
    return np.sort(span_hashes(byte_codes(data), ends[:-1], ends[1:]))


def _share(flags: np.ndarray, first: np.ndarray, of: np.ndarray | None = None) -> np.ndarray:
    """For each row, the share of its entries (or of those in ``of``) that are flagged."""
    total = lambda x: np.diff(np.append(0, np.cumsum(x))[first])
    return total(flags) / np.maximum(total(np.ones(len(flags), bool) if of is None else of), 1)


def votes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which labellers flag each text; one column per labeller."""
    start, end, first = word_spans(data, ends)
    words = span_hashes(byte_codes(data), start, end)
    last = data[end - 1]
    alone = _SYMBOLS[last] & (end - start == 1)
    again = np.append(False, words[1:] == words[:-1])[: len(words)]
    lower = LOWER[data]
    a, b, plain = word_spans(lower, ends, PLAIN_BYTES)
    insult = np.isin(span_hashes(byte_codes(lower), a, b), _hashes(INSULTS))
    return np.column_stack(
        [
            _share(_SYMBOLS[last] & ~alone, first) > 0.3,
            _share(_UPPER[data], ends, _LETTER[data]) > 0.6,
            _share(alone, first) > 0.2,
            _share(again, first) > 0.3,
            _share(insult, plain) > 0,
        ]
    )


def word_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of each text's distinct words and beginnings of words."""
    lower = LOWER[data]
    start, end, first = word_spans(lower, ends, PLAIN_BYTES)
    codes = byte_codes(lower)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(first)) * N_BUCKETS
    found = [row + (span_hashes(codes, start, end) % np.uint64(N_BUCKETS)).astype(np.int64)]
    for n in PREFIXES:
        long = end - start > n
        begun = mix(span_hashes(codes, start[long], start[long] + n) + np.uint64(n))
        found.append(row[long] + (begun % np.uint64(N_BUCKETS)).astype(np.int64))
    packed = np.sort(np.concatenate(found))
    packed = packed[np.append(True, packed[1:] != packed[:-1])[: len(packed)]]
    return packed // N_BUCKETS, packed % N_BUCKETS


def estimate_labellers(flags: np.ndarray, people: np.ndarray, n: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy of each labeller and posterior of each vote pattern, by expectation-maximisation.

    ``flags`` has a row per pattern, ``people`` is 1 for reject, 0 for accept
    and -1 for no vote, ``n`` counts the documents. Starts from a plain majority
    in which one flag is enough.
    """
    said = np.where(people < 0, 1.0, np.where(people == 1, PEOPLE_ACCURACY / (1 - PEOPLE_ACCURACY), (1 - PEOPLE_ACCURACY) / PEOPLE_ACCURACY))
    reject = np.where(people >= 0, people == 1, flags.any(axis=1)) * 0.9 + 0.05
    known = TRUST * max(n.sum(), 1)
    for _ in range(steps):
        weight = np.stack([reject * n, (1 - reject) * n])
        accuracy = (weight @ flags + EXPECTED * known) / (weight.sum(axis=1, keepdims=True) + known)
        log = np.log(accuracy[:, None, :]) * flags + np.log1p(-accuracy[:, None, :]) * (1 - flags)
        odds = np.exp(log[0].sum(axis=1) - log[1].sum(axis=1)) * said * (weight[0].sum() + 1) / (weight[1].sum() + 1)
        reject = odds / (1 + odds)
    return accuracy.T, reject


def _weighted(target: np.ndarray, judged: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Targets and weights, by which documents that people ``judged`` count more and ``share`` of the total is rejected.

    So labels of rejected documents only, or of accepted ones only, don't make
    all others more or less likely to be rejected.
    """
    weight = np.where(judged, PEOPLE_WEIGHT, 1.0)
    bad, good = weight * target, weight * (1 - target)
    bad, good = bad * (share / bad.sum()), good * ((1 - share) / good.sum())
    return bad / (bad + good), (bad + good) * len(target)


def _train(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows of distinct features; the weights of the rows have a mean of 1.

    A feature counts by the logarithm of how much more often rejected than
    accepted documents have it.
    """
    share, few = (weight * target).mean(), 5 + SMOOTHING * len(target)
    bad, good = np.bincount(columns, (weight * target)[rows], size), np.bincount(columns, (weight * (1 - target))[rows], size)
    value = np.log((bad + share * few) * (1 - share) / ((good + (1 - share) * few) * share))
    value[np.abs(value) < LEAST_EVIDENCE] = 0  # else a long text's many common words outweigh the few that tell
    weights, bias = np.full(size, 0.5), float(np.log(share / (1 - share)))
    speed, bias_speed = np.full(size, 1e-10), 1e-10
    each = value[columns]
    for _ in range(TRAINING_STEPS):
        score = np.bincount(rows, weights[columns] * each, len(target)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * weight / len(target)
        slope = np.bincount(columns, error[rows] * each, size) + RIDGE * weights
        speed += slope**2
        bias_speed += error.sum() ** 2
        weights -= LEARNING_RATE * slope / np.sqrt(speed)
        bias -= LEARNING_RATE * error.sum() / np.sqrt(bias_speed)
    return (weights * value).astype(np.float32), float(bias)


def fit_quality_model(docs: DataFrame, labels: DataFrame | None = None, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from ``doc_id, text`` and, if there are any, people's ``labels``: ``doc_id, rejected``.

    The labellers' accuracies come from the votes on all documents. The scorer
    learns from about ``max_rows`` of them, up to half of which are taken from
    the labelled ones, and the rest from all.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if labels is None:
        labels = spark.createDataFrame([], "doc_id long, rejected boolean")
    people = labels.where(F.col("doc_id").isNotNull() & F.col("rejected").isNotNull()).groupBy("doc_id").agg(F.max(F.col("rejected").cast("int")).alias("people"))
    powers = 1 << np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(votes(data, ends) @ powers)], names=["doc_id", "flags"])

    voted = docs.mapInArrow(vote, "doc_id long, flags long").join(people, "doc_id", "left")
    patterns = voted.groupBy("flags", F.coalesce("people", F.lit(-1)).alias("people")).count().collect()
    table = np.array([tuple(r) for r in patterns] or [(0, -1, 0)])
    flags = (table[:, :1] & powers > 0).astype(float)
    accuracy, reject = estimate_labellers(flags, table[:, 1], table[:, 2])
    posterior = {(int(f), int(p)): r for (f, p, _), r in zip(table, reject)}

    n_judged, n_docs = int(table[table[:, 1] >= 0, 2].sum()), int(table[:, 2].sum())
    # Judged documents are taken at least as often as others, so that those taken as others have no label.
    judged_rate = min(1.0, max(max_rows / max(n_docs, 1), max_rows / 2 / max(n_judged, 1)))
    other_rate = (max_rows - judged_rate * n_judged) / max(n_docs - n_judged, 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    # At most about max_rows ids, so they fit into every task.
    judged = F.broadcast(people.where(place < int(1_000_000 * judged_rate)))
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1_000_000))
    sample = docs.join(judged, "doc_id", "left").where(F.col("people").isNotNull() | (place < int(1_000_000 * other_rate)))
    sample = sample.withColumn("people", F.coalesce("people", F.lit(-1)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            row, bucket = word_features(data, ends)
            offsets = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("people"), pa.array(votes(data, ends) @ powers), pa.ListArray.from_arrays(offsets, pa.array(bucket.astype(np.int32)))],
                names=["people", "flags", "buckets"],
            )

    rows = sample.mapInArrow(extract, "people int, flags long, buckets array<int>").toArrow().combine_chunks()
    buckets = rows.column("buckets").combine_chunks()
    seen = rows.column("flags").to_numpy()
    said = rows.column("people").to_numpy()
    target = np.array([posterior[f, p] for f, p in zip(seen.tolist(), said.tolist())])
    size = N_BUCKETS + len(LABELLERS)
    if not 0 < target.sum() < len(target):
        return QualityModel(np.zeros(size, np.float32), 0.0, accuracy)
    target, weight = _weighted(target, said >= 0, float(reject @ table[:, 2] / n_docs))
    row = np.repeat(np.arange(len(target)), buckets.value_lengths().to_numpy(zero_copy_only=False))
    flagged, labeller = np.nonzero(seen[:, None] & powers)
    columns = np.append(buckets.flatten().to_numpy(), N_BUCKETS + labeller)
    weights, bias = _train(np.append(row, flagged), columns, target, weight, size)
    return QualityModel(weights, bias, accuracy)


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``reject_score`` (0 to 1), ``accepted`` and ``flags``, the names of the labellers that flag the text.

    Whole texts are rated, and equal texts alike. Texts without words, null
    ones among them, have nothing against them and are rated by the model's
    bias. Columns of ``docs`` named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    results = ("reject_score", "accepted", "flags")
    names = [c for c in docs.columns if c not in results]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, _ = shared.value
        for rows, data, ends in text_slices(batches, "_text"):
            row, bucket = word_features(data, ends)
            flags = votes(data, ends)
            score = np.bincount(row, weights[bucket], rows.num_rows) + flags @ weights[N_BUCKETS:] + bias
            score = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            named = [[name for name, on in zip(LABELLERS, own) if on] for own in flags.tolist()]
            found = [pa.array(score), pa.array(score < REJECT_FROM), pa.array(named, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*[rows.column(i) for i in range(len(names))], *found], names=[*names, *results])

    kept = [F.col(f"`{c}`") for c in names]
    schema = docs.select(*kept).schema.add("reject_score", "double").add("accepted", "boolean").add("flags", ArrayType(StringType()))
    return docs.select(*kept, F.col("text").alias("_text")).mapInArrow(rate, schema)


def read_people_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reject a document for poor quality or for abuse."""
    return read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))


def rate_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is fit for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rate_quality(docs, fit_quality_model(docs, read_people_labels(spark, data_dir))).drop("text")
