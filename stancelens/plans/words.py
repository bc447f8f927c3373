"""Word reports over the cleaned token table: counts, rankings, charts, JSON."""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.labels import CLASSES, opinion_label
from stancelens.operators.topk import top_k_per_group
from stancelens.plans.cleaning import CLEAN_LABEL_MESSAGES_SQL, clean_tokens_from_tables
from stancelens.plans.hashtags import OPINION_SQL_EXPR
from stancelens.session import checkpoint_root, fresh_dir
from stancelens.sources.files import first_lines

# A word-count map in Python literal style: {'word': 3, "it's": 2}.
FREQUENCY_MAPS_TYPE = "array<map<string,bigint>>"

# A Python \xNN escape: a backslash that is not itself escaped, then x and two hex digits.
PY_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9A-Fa-f]{2})"

# A Python \UNNNNNNNN escape, in two parts around its eight hex digits.
PY_LONG_ESCAPE = r"(?<!\\)((?:\\\\)*)\\U"
HEX_8 = "([0-9A-Fa-f]{8})"


def word_counts_by_class(clean: DataFrame) -> DataFrame:
    """Occurrences of every cleaned word per class, repeats within a message included.

    Exploding and counting is one scan plus a partially combined
    aggregation; a very frequent word costs one row per map task.
    """
    return (
        clean.select("sentiment", F.explode(F.col("tokens_clean")).alias("word"))
        .groupBy("sentiment", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words_by_class(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per class, ties by word in code point order."""
    return top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("word")], k).select(
        "sentiment", "word", "n", F.col("rank").cast("int")
    )


def word_chart_table(top_words: DataFrame) -> DataFrame:
    """Each class's top words ordered by ascending count, with the class title.

    position = k + 1 - rank, k the class's number of top words, so position 1
    is the smallest bar.
    """
    w = Window.partitionBy("sentiment")
    return top_words.select(
        "sentiment",
        opinion_label(F.col("sentiment")).alias("title"),
        "word",
        "n",
        (F.count(F.lit(1)).over(w) + F.lit(1) - F.col("rank")).cast("int").alias("position"),
    )


def top_words_json(top_words: DataFrame) -> DataFrame:
    """One row per class: its ranking as a JSON array of ``[word, n]`` pairs.

    Each pair is an array of two variants (a string and a number), which
    ``to_json`` writes as a mixed JSON array. The ranking is at most k rows
    per class, so gathering it per class is bounded.
    """
    ranked = top_words.groupBy("sentiment").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("_r")
    )
    pairs = F.transform(
        F.col("_r"), lambda s: F.array(s["word"].cast("variant"), s["n"].cast("variant"))
    )
    return ranked.select("sentiment", F.to_json(pairs).alias("ranking"))


def write_top_words_json(rankings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per class, the JSON ranking, in class order in one file.

    There is at most one line per class, so a single ordered file is bounded.
    """
    rankings.orderBy("sentiment").select("ranking").coalesce(1).write.mode(mode).text(path)


def _long_escapes_as_text(text: Column) -> Column:
    """Put the character itself for each ``\\UNNNNNNNN`` escape (JSON has no such escape)."""
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(PY_LONG_ESCAPE + HEX_8), 2))

    def put(done: Column, code: Column) -> Column:
        char = F.decode(F.unhex(code), "UTF-32")
        return F.regexp_replace(done, F.concat(F.lit(PY_LONG_ESCAPE), code), F.concat(F.lit("$1"), char))

    return F.aggregate(codes, text, put)


def _literal_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for line in batch["value"]:
            rows = [(i, word, n) for i, counts in enumerate(ast.literal_eval(line.strip())) for word, n in counts.items()]
            yield pd.DataFrame(rows, columns=["place", "word", "n"])


def read_frequency_maps(spark: SparkSession, path: str, classes=CLASSES) -> DataFrame:
    """``sentiment, word, n`` from the first line of each file at ``path``: a list of word-count maps, one per class.

    The line is read as the Python literal that it is, with every form of quote
    and escape. A file has one such line with a ranking's few words, so this is
    the work of one short task per file; other lines are ignored.
    """
    code = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("place") + 1)
    counts = first_lines(spark, path).select("value").mapInPandas(_literal_maps, "place int, word string, n long")
    return counts.select(code.cast("int").alias("sentiment"), "word", "n")


def chart_word_counts(counts: DataFrame) -> DataFrame:
    """``sentiment, title, word, n, position``: each class's words from the smallest bar up, ties by word descending."""
    bars = Window.partitionBy("sentiment").orderBy(F.asc("n"), F.desc("word"))
    return counts.select(
        "sentiment", opinion_label(F.col("sentiment")).alias("title"), "word", "n", F.row_number().over(bars).cast("int").alias("position")
    )


def chart_saved_words(spark: SparkSession, path: str) -> DataFrame:
    """The table behind the grid of word charts, from the file at ``path`` where the top words were saved."""
    return chart_word_counts(read_frequency_maps(spark, path))


def parse_frequency_maps(lines: DataFrame, classes=CLASSES, col: str = "value") -> DataFrame:
    """Rows ``sentiment, word, n`` from text lines holding lists of word-count maps.

    Each line is a list of maps in Python literal style (single-quoted keys
    are accepted by Spark's JSON reader); the map at list position i belongs
    to ``classes[i]``. An empty map gives no rows.
    """
    code = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("_pos") + 1)
    # Python writes a non-printable Latin-1 character such as a no-break
    # space as \xNN; the JSON reader knows the same character as \u00NN.
    text = F.regexp_replace(_long_escapes_as_text(F.col(col)), PY_HEX_ESCAPE, "$1\\\\u00$2")
    maps = lines.select(
        F.posexplode(
            F.from_json(text, FREQUENCY_MAPS_TYPE, {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"})
        ).alias("_pos", "_map")
    )
    return maps.select(
        code.cast("int").alias("sentiment"), F.explode(F.col("_map")).alias("word", "n")
    ).select("sentiment", "word", F.col("n").cast("long"))


def bigram_counts_by_class(clean: DataFrame) -> DataFrame:
    """Occurrences of each pair of neighbouring tokens per class (never across rows)."""
    t = F.col("tokens_clean")
    pairs = clean.where(F.size(t) >= 2).select(
        "sentiment",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(t) - 1),
                lambda i: F.struct(F.element_at(t, i).alias("first"), F.element_at(t, i + 1).alias("second")),
            )
        ).alias("_p"),
    )
    return pairs.groupBy("sentiment", F.col("_p.first").alias("first"), F.col("_p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinctive_words_by_class(counts: DataFrame, min_total: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each class against the other three.

    score = ln((a + 1) / (A + V)) - ln((b + 1) / (B + V)) with a the word's
    count in the class, b in the others, A and B the token totals and V the
    vocabulary size. Everything is one plan: the class totals are a
    four-row aggregate joined on the class, the grand total and V are scalar
    subqueries, and the per-word total is a window over the word. The word
    counts are shuffled once and the exchange is reused by every branch.
    """
    c = counts.where(F.col("sentiment").isin(*CLASSES))
    class_totals = c.groupBy("sentiment").agg(F.sum("n").alias("_A"))
    grand = class_totals.agg(F.sum("_A")).scalar()
    vocab = c.agg(F.count_distinct("word")).scalar()
    w = Window.partitionBy("word")
    scored = (
        c.withColumn("_wt", F.sum("n").over(w))
        .where(F.col("_wt") >= F.lit(min_total))
        .join(class_totals, "sentiment")
        .select(
            "sentiment",
            "word",
            "n",
            (
                F.log((F.col("n") + 1) / (F.col("_A") + vocab))
                - F.log((F.col("_wt") - F.col("n") + 1) / (grand - F.col("_A") + vocab))
            ).alias("score"),
        )
    )
    return top_k_per_group(scored, ["sentiment"], [F.desc("score"), F.asc("word")], k).select(
        "sentiment", "word", "n", F.col("score").cast("double"), F.col("rank").cast("int")
    )


# --- jobs over a folder of tables -------------------------------------------------


def word_counts_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts_by_class(clean_tokens_from_tables(spark, data_dir))


def top_words_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_by_class(word_counts_by_class(clean_tokens_from_tables(spark, data_dir)))


def word_chart_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_chart_table(top_words_by_class_job(spark, data_dir))


def top_words_json_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rankings as JSON text; also written as one text line per class."""
    checkpoint_root(spark)
    rankings = top_words_json(top_words_by_class_job(spark, data_dir))
    path = path or fresh_dir(spark, "top-words-json")
    rankings = rankings.checkpoint()  # computed once, then written and returned
    write_top_words_json(rankings, path)
    return rankings


def bigram_counts_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_counts_by_class(clean_tokens_from_tables(spark, data_dir))


def distinctive_words_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinctive_words_by_class(word_counts_by_class(clean_tokens_from_tables(spark, data_dir)))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

WORD_COUNTS_BY_CLASS_SQL = f"""
SELECT sentiment, word, count(*) AS n FROM (
  SELECT sentiment, unnest(tokens_clean) AS word FROM ({CLEAN_LABEL_MESSAGES_SQL})) GROUP BY ALL
"""

TOP_WORDS_BY_CLASS_SQL = f"""
SELECT sentiment, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word) AS rank
  FROM ({WORD_COUNTS_BY_CLASS_SQL})) WHERE rank <= 10
"""

WORD_CHART_TABLE_SQL = f"""
SELECT sentiment, {OPINION_SQL_EXPR} AS title, word, n,
  CAST(count(*) OVER (PARTITION BY sentiment) + 1 - rank AS INTEGER) AS position
FROM ({TOP_WORDS_BY_CLASS_SQL})
"""

BIGRAM_COUNTS_BY_CLASS_SQL = f"""
SELECT sentiment, tokens_clean[i] AS first, tokens_clean[i + 1] AS second, count(*) AS n FROM (
  SELECT sentiment, tokens_clean, unnest(range(1, len(tokens_clean))) AS i FROM ({CLEAN_LABEL_MESSAGES_SQL}))
GROUP BY ALL
"""

DISTINCTIVE_WORDS_BY_CLASS_SQL = f"""
WITH c AS (SELECT * FROM ({WORD_COUNTS_BY_CLASS_SQL}) WHERE sentiment IN (-1, 0, 1, 2)),
tot AS (SELECT sentiment, sum(n) AS a_total FROM c GROUP BY sentiment),
g AS (SELECT sum(n) AS grand, count(DISTINCT word) AS v FROM c),
w AS (SELECT word, sum(n) AS wt FROM c GROUP BY word),
s AS (
  SELECT c.sentiment, c.word, c.n,
    ln((c.n + 1) / (tot.a_total + g.v)) - ln((w.wt - c.n + 1) / (g.grand - tot.a_total + g.v)) AS score
  FROM c JOIN tot USING (sentiment) JOIN w USING (word), g WHERE w.wt >= 20)
SELECT sentiment, word, n, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY score DESC, word) AS rank FROM s)
WHERE rank <= 10
"""
