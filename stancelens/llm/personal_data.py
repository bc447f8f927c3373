"""Find personal data: well-formed addresses and numbers, and what looks like them.

Formats with a check (a valid IP address, a card number's check digit) are
found by rule. Wider patterns then propose spans that may overlap: any long
number, any word with an at sign, any spelled-out mail address, account numbers,
IPv6 addresses, and long strings of letters and digits, as keys and tokens are.
Boosted trees score each by its format and the text around it. They learn from
the proposals that a rule confirms or not, and from confirmed addresses and
numbers written in ways that no rule knows. All proposals take part. One is
added from the score at which enough of them are confirmed, each judged by trees
that didn't learn from it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_table

# Each kind's format, in order of precedence. Formats start where a word or number starts, or where the last match
# ended (\G): a match that fails there fails at every later character too.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "number": r"[+(]?[0-9][\x20().0-9-]{5,}[0-9]",
    "address": r"(?:\G|(?<![^\x20\x09-\x0D@,;]))[^\x20\x09-\x0D@,;]++@[^\x20\x09-\x0D@,;]++",
    "spelled": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++ ?[(\[{]at[)\]}] ?[a-z0-9-]+(?: ?[(\[{]dot[)\]}] ?|\.)[a-z]{2,}",
    "ipv6": r"(?:\G|(?<![0-9A-Fa-f:.]))[0-9A-Fa-f]{1,4}+(?::{1,2}[0-9A-Fa-f]{1,4}+){2,7}+(?![0-9A-Fa-f:])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "secret": r"(?:\G|(?<![A-Za-z0-9_+/=-]))[A-Za-z0-9_+/=-]{16,}+",
}
KINDS = [*FORMATS, *PROPOSALS]
# Characters that every match of a kind has; texts without them are not searched.
HINTS = {"email": "@", "phone": "+", "address": "@", "ip": ".", "ipv6": ":"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CUES = r"(?i)(?:mail|phone|call|tel|mobile|fax|card|visa|account|iban|contact|address|\bip\b)[^.]*$"
ASSIGNED = r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|bearer|credential)s?[\"']?\x20*(?:[:=]|\x20)\x20*[\"']?$"
CONTEXT = 24
# Matches whose positions are added up at once.
SECTION = 128

TREES = 12
DEPTH = 3
# Parts of the proposals, each judged by trees that learned from the others.
FOLDS = 2
# Share of the proposals above the threshold that a rule must confirm.
PRECISION = 0.98
FEATURES = ("size", "digits", "letters", "gaps", "dots", "plus", "at", "after_word", "before_word", "cue")


class SpanModel(NamedTuple):
    """Trees and the score from which a proposal counts; without a model nothing is added."""

    trees: object | None
    threshold: float


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them, added up in sections, so that long arrays stay cheap."""
    none = F.array().cast("array<int>")
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
    add_up = lambda part: F.aggregate(part, none, lambda sums, n: F.concat(sums, F.array(last(sums) + n)))
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(SECTION))
    sections = F.transform(starts, lambda i: add_up(F.slice(numbers, i, F.lit(SECTION))))
    joined = lambda parts: with_value(
        add_up(F.transform(parts, last)),
        lambda ends: F.flatten(F.transform(parts, lambda part, i: F.transform(part, lambda n: n + F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0))))),
    )
    return F.when(F.size(numbers) > 0, with_value(sections, joined)).otherwise(none)


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches from left to right: kind, start, end (in characters), text and what stands around it."""

    def located(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        lengths = F.transform(found, lambda m, i: F.length(F.get(between, i)) + F.length(m))
        span = lambda ends: lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("text"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after"),
        )
        return with_value(with_value(lengths, running_sums), lambda ends: F.transform(found, span(ends)))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    listed = with_value(parts, located)
    empty = F.array().cast("array<struct<kind: int, start: int, end: int, text: string, before: string, after: string>>")
    return F.when(F.contains(text, F.lit(HINTS[kind])), listed).otherwise(empty) if kind in HINTS else listed


def is_valid(span: Column) -> Column:
    """The checks that a format alone doesn't make."""
    digits = F.regexp_replace(span["text"], "[^0-9]", "")
    n, kind = F.length(digits), span["kind"]
    return (
        F.when(kind == KINDS.index("ip"), F.rlike(span["text"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
        .when(kind == KINDS.index("card"), n.between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == KINDS.index("phone"), n.between(9, 15))
        .otherwise(F.lit(True))
    )


def account_remainder(text: Column) -> Column:
    """The remainder by which account numbers are checked: 1 for a right one. Letters count as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    add = lambda rest, c: F.pmod(rest * F.when(c >= "A", F.lit(100)).otherwise(F.lit(10)) + value(c), F.lit(97))
    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add)


def is_proposed(span: Column) -> Column:
    """Leaves out long words without a digit or without a letter, which no key or token is."""
    mixed = F.rlike(span["text"], F.lit("[0-9]")) & F.rlike(span["text"], F.lit("[A-Za-z]"))
    return (span["kind"] != KINDS.index("secret")) | mixed


def speaks_for_itself(span: Column) -> Column:
    """Whether a proposal is personal data or a secret by its own check or by the word before it."""
    kind = span["kind"]
    return (
        F.when(kind == KINDS.index("account"), account_remainder(span["text"]) == 1)
        .when(kind == KINDS.index("ipv6"), F.regexp_count(span["text"], F.lit(":")) == 7)
        .when(kind == KINDS.index("secret"), F.rlike(span["before"], F.lit(ASSIGNED)))
        .otherwise(F.lit(False))
    )


def mark_overlaps(found: DataFrame) -> DataFrame:
    """``row, span, confirmed`` of each proposal: whether it shares a character with a span in ``base``.

    In order of their starts, that is so if a base span before it ends after its
    start, or if the next one starts before its end.
    """
    base = found.select("row", F.explode("base").alias("span"), F.lit(True).alias("is_base"))
    every = base.unionByName(found.select("row", F.explode("proposed").alias("span"), F.lit(False).alias("is_base")))
    forwards, backwards = Window.partitionBy("row").orderBy("span.start"), Window.partitionBy("row").orderBy(F.desc("span.start"))
    reached = F.max(F.when(F.col("is_base"), F.col("span.end"))).over(forwards.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("is_base"), F.col("span.start"))).over(backwards.rangeBetween(Window.unboundedPreceding, -1))
    confirmed = F.coalesce(reached > F.col("span.start"), F.lit(False)) | F.coalesce(following < F.col("span.end"), F.lit(False))
    return every.withColumn("confirmed", confirmed).where("NOT is_base").drop("is_base")


def rewritten(base: DataFrame) -> DataFrame:
    """Mail addresses and phone numbers among the ``span`` of each row, spelled out or without ``+``, where they stood."""
    text, kind = F.col("span.text"), F.col("span.kind")
    one_way = F.pmod(F.xxhash64(text), F.lit(2)) == 0
    spelled = F.when(one_way, F.regexp_replace(F.regexp_replace(text, r"\.(?=[^.@]*$)", " [dot] "), "@", " [at] ")).otherwise(F.regexp_replace(text, "@", "(at)"))
    local = F.when(one_way, F.regexp_replace(text, r"^\+", "")).otherwise(F.regexp_replace(text, r"^\+(?:[0-9]{1,3}[ .-]+)?", ""))
    other = F.when(kind == KINDS.index("email"), spelled).when(kind == KINDS.index("phone"), local)
    return base.where(other.isNotNull()).select(F.col("span").withField("text", other).alias("span"))


def with_features(proposals: DataFrame) -> DataFrame:
    """Numbers that describe the ``span`` of each row; none of them repeats a rule's check."""
    text, before, after = F.col("span.text"), F.col("span.before"), F.col("span.after")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    flag = lambda value: F.coalesce(value, F.lit(False)).cast("int")
    values = [
        F.length(text), count("[0-9]"), count("[A-Za-z]"), count("[ ()-]+"), count(r"\."), count(r"\+"), count("@"),
        flag(F.rlike(before, F.lit("[A-Za-z0-9]$"))), flag(F.rlike(after, F.lit("^[A-Za-z0-9]"))), flag(F.rlike(before, F.lit(CUES))),
    ]
    return proposals.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


def _as_vectors(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def _scored(described: DataFrame, model: object) -> DataFrame:
    return model.transform(_as_vectors(described)).withColumn("score", vector_to_array("probability")[1])


def fit_span_model(proposals: DataFrame) -> SpanModel:
    """Learn from all rows of ``span`` and ``confirmed``.

    Rows are dealt into folds by their text, and each fold is scored by trees
    that learned from the others. The threshold is the least score from which
    the share of confirmed rows is ``PRECISION`` or more. The trees returned
    learned from every row. Rows that look the same to them are one row with a
    weight, so learning takes little more time on a larger table.
    """
    fold = F.pmod(F.xxhash64("span.text", F.lit(1)), F.lit(FOLDS)).alias("fold")
    described = with_features(proposals).select(*FEATURES, F.col("confirmed").cast("double").alias("label"), fold)
    rows = described.groupBy(*described.columns).agg(F.count("*").cast("double").alias("weight")).checkpoint()
    found = rows.select("fold", "label").distinct().collect()
    if any(len({r.label for r in found if r.fold != k}) < 2 for k in range(FOLDS)):
        return SpanModel(None, 1.0)
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight")
    fit = lambda part: learner.fit(_as_vectors(part).select("features", "label", "weight"))
    judged = reduce(DataFrame.union, [_scored(rows.where(F.col("fold") == k), fit(rows.where(F.col("fold") != k))) for k in range(FOLDS)])
    levels = judged.groupBy(F.round("score", 2).alias("level")).agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n"))
    threshold, good, total = 1.01, 0.0, 0.0
    for level, right, n in sorted(levels.collect(), reverse=True):
        good, total = good + right, total + n
        if good >= PRECISION * total:
            threshold = level - 0.005
    return SpanModel(fit(rows), threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added``: spans found by rule, and spans that only the model finds, none of which overlaps the former.

    A span has a kind (index into ``KINDS``), start, end and text. Each rule's
    matches are read from left to right without overlaps, and those that fail
    its check are dropped. Whole texts are searched; null texts are empty;
    every row is searched by itself, repeated ones too. Other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    every = lambda patterns: F.concat(*[spans(F.col("text"), kind, pattern) for kind, pattern in patterns.items()])
    found = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.filter(every(FORMATS), is_valid).alias("base"), F.filter(every(PROPOSALS), is_proposed).alias("proposed"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    proposals = mark_overlaps(found).checkpoint()
    # No rule can confirm a spelled-out address, so those found are no examples of what isn't personal.
    right = F.col("confirmed") | speaks_for_itself(F.col("span"))
    examples = proposals.where(right | (F.col("span.kind") != KINDS.index("spelled"))).select("span", right.alias("confirmed"))
    others = rewritten(found.select(F.explode("base").alias("span"))).withColumn("confirmed", F.lit(True))
    model = fit_span_model(examples.unionByName(others))
    none = F.array().cast(found.schema["base"].dataType)
    if model.trees is None:
        return found.select("doc_id", "base", none.alias("added"))
    chosen = _scored(with_features(proposals.where("NOT confirmed")), model.trees).where(F.col("score") >= model.threshold)
    added = chosen.groupBy("row").agg(F.collect_list("span").alias("added"))
    return found.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def spans_as_text(found: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and positions."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in FORMATS],
        F.sha2(spans_as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_as_text(F.concat("base", "added")).alias("spans"),
    )
