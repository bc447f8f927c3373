"""Corpus operations on small made-up documents, compared with plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stancelens.llm import (
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    suffix_arrays,
    suffix_trees,
)

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "li", "mu") for b in ("ra", "te", "no") for c in ("s", "n", "", "m")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, a repeated row, copies, near copies, a long periodic text, and a shared passage."""
    shared = prose(1, 70)
    near = prose(2, 300).split()
    edited = [*near]
    edited[150] = "changed"
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, prose(5, 400)), (5, prose(5, 400)), (6, prose(5, 400)),
        (7, " ".join(near)), (8, " ".join(edited)), (9, "round and round " * 3000), (10, prose(10, 40) + " " + shared + " " + prose(11, 30)),
        (11, prose(12, 25) + "\n" + shared.replace(" ", "  ") + " end"), (12, prose(13, 60) + " é " + shared), (None, prose(14, 90)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a" if (i or 0) % 3 else None, "x", 7, 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, shard int, size int")


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def same(found: list, wanted: list) -> bool:
    return sorted(map(repr, found)) == sorted(map(repr, wanted))


def test_passages_of_earlier_documents_go(docs, texts):
    first: dict[tuple, float] = {}
    parts = [(i, split(t)) for i, t in texts]
    for i, words in parts:
        for k in range(len(words) - 49):
            key = tuple(words[k : k + 50])
            first[key] = min(first.get(key, np.inf), np.inf if i is None else i)
    wanted = []
    for i, words in parts:
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < (np.inf if i is None else i) for j in range(k, k + 50)}
        wanted.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    found = [tuple(r) for r in suffix_trees.remove_repeated_passages(docs).collect()]
    assert same(found, wanted)
    assert sum(w[3] for w in wanted) > 400


def brute_bytes(texts):
    count = Counter(t.encode()[k : k + 200] for _, text in texts if (t := text or "") for k in range(len(t.encode()) - 199))
    for i, text in texts:
        raw = (text or "").encode()
        cover = np.zeros(len(raw) + 1, int)
        for k in range(len(raw) - 199):
            if count[raw[k : k + 200]] > 1:
                cover[k] += 1
                cover[k + 200] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        yield i, bytearray(kept), len(raw), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())


def test_repeated_bytes_go_everywhere(docs, texts):
    found = [tuple(r) for r in suffix_arrays.remove_repeated_bytes(docs).collect()]
    as_bytes = [(r[0], bytearray(r[1]), *r[2:]) for r in found]
    assert same(as_bytes, list(brute_bytes(texts)))


def test_groups_too_large_for_one_index_are_cut_anew(spark, texts, monkeypatch):
    from stancelens.llm import repeats

    monkeypatch.setattr(repeats, "INDEX_BYTES", 600)
    many = [(100 + i, prose(200 + i, 20) + " " + prose(1, 70) + " " + prose(300 + i, 20)) for i in range(12)]
    frame = spark.createDataFrame(many, "doc_id long, text string")
    found = [(r[0], bytearray(r[1]), *r[2:]) for r in suffix_arrays.remove_repeated_bytes(frame).collect()]
    assert same(found, list(brute_bytes(many)))


def test_one_byte_repeated_millions_of_times(spark):
    frame = spark.createDataFrame([(1, "-" * 3_000_000), (2, prose(1, 90))], "doc_id long, text string")
    found = {r.doc_id: (len(r.kept), r.n_removed, r.n_spans) for r in suffix_arrays.remove_repeated_bytes(frame).collect()}
    assert found == {1: (0, 3_000_000, 1), 2: (len(prose(1, 90)), 0, 0)}


def test_near_duplicates_match_exact_similarity(docs, texts):
    def shingled(text):
        words = split(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingled(t) for _, t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    wanted = [(i, min([i, *(texts[j][0] for j in linked)]) if linked else i, len(linked)) for (i, _), linked in zip(texts, links)]
    assert same([tuple(r) for r in near_duplicates.join_near_duplicates(docs).collect()], wanted)


def test_links_across_blocks_count_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 3)
    base = prose(3, 400).split()
    rows = [(i, " ".join([*base[: 20 * i + 5], f"new{i}", *base[20 * i + 6 :]])) for i in range(10)]
    found = near_duplicates.join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r)[1:] for r in found} == {(0, 9)} and len(found) == 10


def test_copies_with_and_without_an_id_are_one_class(spark):
    rows = [(None, prose(6, 50)), (4, prose(6, 50)), (3, prose(6, 50)), (5, prose(7, 50))]
    found = near_duplicates.join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert same([tuple(r) for r in found], [(None, 3, 2), (4, 3, 2), (3, 3, 2), (5, 5, 0)])


def test_short_texts_are_told_apart_by_word_order():
    def shingled(*texts):
        raw = [t.encode() for t in texts]
        found = near_duplicates.shingles(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        return [s.tolist() for s in found]

    words = "one two three four five".split()
    assert [len(shingled(" ".join(words[:n]))[0]) for n in range(6)] == [0, 1, 1, 1, 1, 1]
    there, back, again = shingled("New York", "York New", "New  York")
    assert there == again != back
    assert shingled("New York") == [there]


def test_prefixes_shared_by_very_many_sets(spark):
    # Only sets with large hashes, so that few of them add up to more than a long holds.
    sets = spark.range(3000).selectExpr("cast(cast(id AS string) AS binary) AS set_id", "id AS first_id", "struct(id AS doc_id, id AS text_key) AS rep", "1L AS copies", "array(5L, 6L) AS tree_keys")
    large = sets.where("xxhash64(set_id) > 1L << 62")
    assert near_duplicates._candidates(large).select("set_id", "tree").distinct().count() == large.count() > 600


def test_language_of_unseen_texts(spark):
    made = {"xx": "abcde", "yy": "vwxyz"}  # made-up languages with letters of their own
    pick = random.Random(4)
    rows = [(i, "".join(pick.choice(made[lang] + " ") for _ in range(80)), lang) for i in range(200) for lang in made]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(frame.where("doc_id < 100"))
    assert language.predict_language(frame.where("doc_id >= 100"), model).where("lang = lang_pred AND score > 0.9").count() == 200
    odd = spark.createDataFrame([(1, None, 0.5), (2, "12 + 3", 0.5), (3, "", 0.5), (4, "½ ② 1² _", 0.5)], "doc_id long, text string, score double")
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, model).collect()} == {("und", 0.0)}


def test_language_scores_equal_a_sum_over_ngrams(spark, monkeypatch):
    texts = ["abc de", "x", "zz top é" * 40, "", "b" * 3000]
    encoded = [t.encode() for t in texts]
    lower = language._lower_texts(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
    weights = np.random.default_rng(3).normal(size=(1 << 10, 3)).astype(np.float32)
    first, grams = language._ngram_buckets(lower, 1 << 10, (1, 2, 3))
    wanted = [sum(weights[g[i]].astype(float) for g in grams for i in range(a, a + len(t))) for a, t in zip(first, lower)]
    for cells in (1 << 24, 30, 3):
        monkeypatch.setattr(language, "CELLS", cells)
        assert np.allclose(language._log_likelihoods(weights, first, grams), wanted, atol=1e-2)


def test_fingerprints_know_an_edited_text(docs, texts):
    rows = fingerprints.compare_with_edits(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    ordered = sorted(texts, key=lambda r: (-(r[0] if r[0] is not None else -1), r[1] or ""))
    following = {a[0]: b[1] or "" for a, b in zip(ordered, [*ordered[1:], ordered[0]])}
    by_id = {r.doc_id: r for r in rows}
    for i in (None, 4, 7, 9, 12):
        text = dict(texts)[i]
        assert by_id[i].edited_sha256 == hashlib.sha256(fingerprints.edited(text, following[i]).encode()).hexdigest()
    assert by_id[8].near_next > 0.8 and by_id[5].fingerprint == by_id[6].fingerprint
    assert by_id[12].near_edited > 0.4 > by_id[10].near_next


def test_entropy_is_exact_wherever_a_window_stands():
    data = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint8)
    levels = fingerprints.entropy_levels(data)
    assert len(levels) == len(data) - fingerprints.WINDOW + 1
    assert all(fingerprints.entropy_levels(data[k : k + fingerprints.WINDOW])[0] == levels[k] for k in range(len(levels)))


def test_benchmark_passages(spark):
    item = [f"w{i}" for i in range(12)]
    changed = [*item[:4], "other", *item[5:]]
    rows = [(1, "a b " + " ".join(item).upper() + "!"), (2, " ".join(changed)), (3, " ".join(item[:9])), (4, None), (5, "x short, ITEM y"), (6, "w4 w4")]
    rows.append((7, "w3 w4 w5 w3 w4 w5"))  # so the changed word isn't in the item's rarest pair
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "short item"), (9, ""), (10, None)], "item_id long, text string")
    found = decontamination.contamination(decontamination.find_benchmark_passages(frame, items))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in found.collect()}
    assert got == {1: (14, 12, ["7"], []), 2: (12, 0, [], ["7"]), 3: (9, 0, [], []), 4: (0, 0, [], []), 5: (4, 2, ["8"], []), 6: (2, 0, [], []), 7: (6, 0, [], [])}


def test_benchmark_passages_equal_a_search_at_every_word(spark):
    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    # Few words, so that passages overlap, repeat within an item and share their pairs.
    pick = random.Random(12)
    items = [(i, " ".join(pick.choices("abcd", k=pick.choice((1, 2, 5, 10, 11, 30))))) for i in range(40)] + [(3, "É b-C"), (3, "a"), (77, None), (78, "..."), (None, "d d")]
    rows = [(i, " ".join(pick.choices("abcdef", k=pick.randrange(60)))) for i in range(60)]
    rows += [(100 + i, f"x {items[i][1].upper()}, {items[i + 1][1]} y") for i in range(39)] + [(5, rows[5][1]), (None, "é B c"), (200, None), (201, "a " * 30_000)]
    wanted = []
    for doc, text in rows:
        words, hit, names = plain(text), set(), set()
        for item, passage in items:
            own = plain(passage)
            size = min(len(own), 10)
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            at = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit |= {j for k in at for j in range(k, k + size)}
            names |= {item} if at else set()
        wanted.append((doc, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, matches string, text_key int")
    found = decontamination.contamination(decontamination.find_benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string")))
    got = [(r.doc_id, r.n_words, r.n_hit, [i for i in r["items"] if i is not None]) for r in found.collect()]
    assert same(got, wanted) and sum(w[2] > 0 for w in wanted) > 40


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é a@b.com_x@c.com 1.2.3.4.5.6.7.8 300.1.1.1"), (2, "+1 (389) 555-5010, 4703443633947811 x 4703 4436-3394 7812"), (3, None), (4, "9" * 20_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.s for r in found.select("doc_id", personal_data.spans_as_text(found["base"]).alias("s")).collect()}
    assert got[1] == "email:2:9,email:9:17,ip:18:25,ip:26:33"
    assert got[2] == "phone:0:17,card:19:35"
    assert got[3] == got[4] == ""


def python_spans(text):
    """The four rules with Python's own regular expressions."""
    text, found = text or "", []

    def check_digit(digits):
        doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda t: all(int(n) < 256 for n in t.split("."))),
        (r"[0-9](?:[\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and check_digit(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    for kind, (pattern, is_right) in enumerate(rules):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if is_right(m.group())]
    return ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_rules_equal_python_patterns_on_many_and_long_texts(spark):
    # Made-up fragments of addresses and numbers, joined at random, and one text with 20,000 addresses.
    pick = random.Random(8)
    pieces = ["a.b@c.de", "@", "x@y", ".com", "10.0.0.1", "999.1.1.1", "+1 ", "(389) ", "555-5010", "4703443633947811", "-", " ", "é", "😀", "\n", "7"]
    rows = [(i, "".join(pick.choices(pieces, k=pick.randrange(1, 40)))) for i in range(300)]
    rows += [(3, rows[3][1]), (400, " ".join(f"user{i}@site{i}.com" for i in range(20_000))), (None, "a@b.c"), (401, "")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, span string, row int")
    found = personal_data.find_personal_data(frame)
    got = found.select("doc_id", personal_data.spans_as_text(found["base"]).alias("s")).collect()
    assert same([tuple(r) for r in got], [(i, python_spans(t)) for i, t in rows])


def test_secrets_and_account_numbers_are_added(spark):
    # Made-up tokens and a published sample account number; long words, hashes of files and wrong numbers stay.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{token(i)}" now' if i % 2 else f"an extraordinarilylongwordwithoutend and mail me{i}@site.com") for i in range(400)]
    rows += [(900, "pay to GB82 WEST 1234 5698 7654 32 today"), (901, "at 2001:db8:0:0:1:2:3:4 there")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    added = {r.doc_id: [s.text for s in r.added] for r in found.where("size(added) > 0").collect()}
    assert all(added[i] == [token(i)] for i in range(1, 400, 2)) and not any(i in added for i in range(0, 400, 2))
    check = lambda text: spark.range(1).select(personal_data.account_remainder(personal_data.F.lit(text))).first()[0]
    assert check("GB82 WEST 1234 5698 7654 32") == 1 != check("GB82 WEST 1234 5698 7654 23")


def test_personal_data_in_other_formats_is_added(spark):
    # Made-up addresses, phone numbers and order numbers.
    made = ["mail me at user{0}@site{0}.com today", "call me at +1 389 555 {0:04d} today", "order 70{0:08d} was shipped", "seats@{0} are free"]
    rows = [(i, made[i % 4].format(i)) for i in range(800)]
    rows += [(9001, "mail me at jane [at] example [dot] com today"), (9002, "call me at 389 555 5010 today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    added = {r.doc_id: [s.text for s in r.added] for r in found.where("size(added) > 0").collect()}
    assert added == {9001: ["jane [at] example [dot] com"], 9002: ["389 555 5010"]}


def test_rare_proposals_teach_the_model_on_a_large_table(spark):
    # Made-up numbers: of 200,000, only ten are confirmed.
    rare = "id % 20000 = 7"
    text = f"CASE WHEN {rare} THEN concat('+1 389 555 ', 1000 + id DIV 20000) ELSE cast(1000000 + id AS string) END"
    span = f"named_struct('kind', 4, 'start', 0, 'end', 9, 'text', {text}, 'before', '', 'after', '')"
    model = personal_data.fit_span_model(spark.range(200_000).selectExpr(f"{span} AS span", f"{rare} AS confirmed"))
    assert model.trees is not None and 0.5 < model.threshold < 1


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17 + 1), source) for i in range(900) for source in ("a", "b", None)[: 1 + (i % 3)]]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = mixed.groupby(mixed["source"].fillna("~")).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["target"] - by["taken"]).abs().max() <= 1 and (mixed["taken"] <= 2 * mixed["size"]).all()
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by["target"] <= 2 * by["size"] + 1e-6).all()


def test_shards_are_a_permutation(spark):
    for n in (1, 2, 37, 1000):
        rows = spark.range(n).selectExpr("id AS doc_id", "cast(id AS string) AS text", "'mine' AS slot")
        found = sharding.shard_documents(rows, 8).toPandas()
        assert sorted(found["slot"] * 8 + found["shard"]) == list(range(n))


def test_quality_model_learns_from_votes_and_people(spark):
    # Made-up junk: shouted texts, and texts with an invented insult that only people know.
    pick = lambda i: prose(i, 60)
    rows = [(i, pick(i).upper() if i % 5 == 0 else pick(i) + " zorgle zorgle" * (i % 5 == 1)) for i in range(1500)]
    frame = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    people = frame.where("doc_id < 1000").selectExpr("doc_id", "doc_id % 5 < 2 AS rejected")
    rated = quality.rate_quality(frame, quality.fit_quality_model(frame, people)).where("doc_id >= 1000 AND doc_id < 9000")
    assert rated.where("accepted = (doc_id % 5 >= 2)").count() >= 490
    alone = quality.rate_quality(frame, quality.fit_quality_model(frame)).where("doc_id < 9000 AND doc_id % 5 != 1")
    assert alone.where("accepted = (doc_id % 5 >= 2)").count() >= 1190


def test_few_or_one_sided_labels_leave_the_votes_in_place(spark):
    # Made-up junk: shouted texts. People judged a few documents only, or reported junk only.
    rows = [(i, prose(i, 60).upper() if i % 20 == 0 else prose(i, 60)) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for judged in ("doc_id IN (1, 2, 3)", "doc_id % 20 = 0 AND doc_id < 1000"):
        people = frame.where(judged).selectExpr("doc_id", "doc_id % 20 = 0 AS rejected")
        rated = quality.rate_quality(frame, quality.fit_quality_model(frame, people))
        assert rated.where("accepted = (doc_id % 20 > 0)").count() >= 1490


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        suffix_trees.remove_repeated_passages(empty), suffix_arrays.remove_repeated_bytes(empty), near_duplicates.join_near_duplicates(empty),
        language.predict_language(empty, language.fit_language_model(empty)), fingerprints.compare_with_edits(empty),
        decontamination.find_benchmark_passages(empty, items), personal_data.find_personal_data(empty), mixing.mix_documents(empty),
        sharding.shard_documents(empty), quality.rate_quality(empty, quality.fit_quality_model(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
