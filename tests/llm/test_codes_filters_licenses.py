"""Vector codes, the filter audit and the license scan on small made-up rows, compared with plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from stancelens.llm import filter_audit, license_scan, vector_codes

def python_codes(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by comparing every part with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    matrix = np.array([r[1] for r in kept])
    width = matrix.shape[1] // parts
    code, error = [""] * len(kept), np.zeros(len(kept), int)
    for p in range(parts):
        part = matrix[:, p * width : (p + 1) * width]
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            if step < rounds:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        code = [c + f"{n:02x}" for c, n in zip(code, nearest)]
        error += distance.min(axis=1)
    by_label = Counter()
    for (_, _, label), e in zip(kept, error.tolist()):
        by_label[label] += e
    return Counter((r[0], c, e, by_label[r[2]]) for r, c, e in zip(kept, code, error.tolist()))


def vector_rows(n: int) -> list[tuple]:
    pick = random.Random(n)
    rows = [(i, [round(pick.uniform(-1, 1), 2) for _ in range(8)], pick.choice([1, 2, None])) for i in range(n)]
    rows += [(5, rows[5][1], 1), (n, [0.5] * 8, 1), (n + 1, [0.5] * 8, 2)]  # a repeated row, and equal vectors
    return [*rows, (n + 2, None, 1), (n + 3, [0.1, None] * 4, 1), (n + 4, [math.nan] * 8, 1), (n + 5, [math.inf] * 8, None), (n + 6, [], 1)]


@pytest.mark.parametrize("n", [6, 700])
def test_vector_codes_equal_a_full_comparison(spark, n):
    rows = vector_rows(n)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, vector int")
    coded, codebooks = vector_codes.compress_vectors(frame)
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in coded.collect()) == python_codes(rows)
    assert [b.shape for b in codebooks] == [(min(n + 3, 256), 2)] * 4


def test_large_components_keep_their_exact_distance():
    part, book = np.array([[1 << 24, 0], [-(1 << 24), 3]]), np.array([[0, 0], [1 << 24, 1]])
    index, error = vector_codes.nearest_entries(part, book)
    assert index.tolist() == [1, 0] and error.tolist() == [1, (1 << 48) + 9]


def python_audit(docs, labels):
    good, toxic = ({i for i, q, t in labels if i is not None and (q, t)[k] == 1} for k in (0, 1))
    first = defaultdict(lambda: math.inf)
    for i, text, _ in docs:
        first[text or ""] = min(first[text or ""], math.inf if i is None else i)
    parts = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text), first[text] < (math.inf if i is None else i),
        ]
        parts[source or ""].append(("".join(f for f, failed in zip("ABCDE", fails) if failed), i in good, i in toxic))
    for part, rows in parts.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, start=1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(gone)
                alone, earlier = sum(r[0] == f for r in rows), sum(f in r[0] for r in rows) - len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), earlier, alone, sum(r[1] for r in gone), sum(r[2] for r in gone))))
        yield from ((*row, total[f]) for f, row in steps)


def test_filter_audit_equals_applying_every_order(spark):
    pick = random.Random(3)
    plain = lambda n, letters="abcdefgh": " ".join("".join(pick.choices(letters, k=4)) for _ in range(n))
    made = [plain(60), plain(60, "ab"), plain(20), plain(60).upper(), plain(55) + " 5%", "x " * 30_000, "É|A", "", None]
    docs = [(i, pick.choice(made) if i % 3 else plain(60), pick.choice(["a", "b", "", None])) for i in range(120)]
    docs += [(None, made[0], "a"), (None, "only without an id", "b"), (None, "only without an id", "b"), docs[7], (7, "same id, other text", "a")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(3, 1, 0), (None, 1, 1), (6, None, None)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, row long, part string")
    found = filter_audit.audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert Counter(tuple(r) for r in found.collect()) == Counter(python_audit(docs, labels))


def python_licenses(text):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(upper))
    words, places, labels, score = split(text or ""), [], set(), 0.0
    for phrase, label in license_scan.PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        places += [(label, len(at), at[0], at[-1])] if at else []
        labels |= {label} if at else set()
    for block in re.split(r"[\r\n]+|(?<=[.!?;])[ \t]+", text or ""):
        for label, notice in license_scan.NOTICES:
            wanted = set(split(notice))
            common = len(wanted & set(split(block)))
            if 100 * common >= license_scan.THRESHOLD * len(wanted):
                labels, score = labels | {label}, max(score, common / len(wanted))
    return len(words), places, sorted(labels), 1.0 if places else score


def test_license_scan_equals_comparing_all_notices(spark):
    pick = random.Random(5)
    lines = [text for _, text in license_scan.NOTICES]
    texts = [None, "", " .\n", "CC BY", "cc by cc by, ccby CC\nBY-NC é cc bye", "All rights\treserved! The GNU General Public License.", "x" * 100_000]
    for i in range(200):
        notice = pick.choice(lines).split()
        if i % 3:
            del notice[pick.randrange(len(notice))]
        pick.shuffle(notice) if i % 7 == 0 else None
        texts.append("\n".join(["some words. of the work", f"Here: {' '.join(notice)} {'and so on ' * (i % 4)}end.", "license of public terms"]))
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "CC BY"), (None, "cc by")]
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, row long, words string, labels string")
    found = license_scan.find_licenses(frame).collect()
    got = [(r.doc_id, (r.n_words, [(p.label, *p["at"]) for p in r.phrases], r.labels, round(r.score, 9))) for r in found]
    wanted = [(i, (*(w := python_licenses(t))[:3], round(w[3], 9))) for i, t in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))
    assert sum(bool(w[1][2]) for w in wanted) > 80


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [vector_codes.compress_vectors(vectors)[0], filter_audit.audit_filters(docs, labels), license_scan.find_licenses(docs)]
    assert [r.count() for r in results] == [0, 0, 0]
