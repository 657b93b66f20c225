"""Jobs over the programme catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.text import words
from qoscube.operators.near_duplicates import near_duplicate_pairs
from qoscube.sources.tables import read_table


def programmes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "programmes")


def tag_rows(df: DataFrame) -> DataFrame:
    """One row per tag with its position; programmes without tags keep one empty row."""
    n_tags = F.when(F.col("tags").isNotNull(), F.size("tags")).cast("int")
    return df.select("programme_id", n_tags.alias("n_tags"), F.posexplode_outer("tags").alias("pos", "tag")) \
             .select("programme_id", F.col("pos").cast("int"), "tag", "n_tags")


# Tag rows as plain SQL over the table ``programmes``.
PROGRAMME_TAG_EXPLODE_SQL = """
SELECT programme_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag,
       CAST(len(tags) AS INTEGER) AS n_tags
FROM programmes
WHERE len(tags) > 0
UNION ALL
SELECT programme_id, NULL AS pos, NULL AS tag, CAST(len(tags) AS INTEGER) AS n_tags
FROM programmes
WHERE tags IS NULL OR len(tags) = 0
"""


def programme_tag_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme tags, one row each, with positions."""
    return tag_rows(programmes(spark, base_dir))


def normalised_title(c: F.Column) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def title_near_duplicates(df: DataFrame) -> DataFrame:
    """Programme pairs whose normalised titles are equal or one edit apart."""
    t = df.select("programme_id", normalised_title(F.col("title")).alias("t"))
    return near_duplicate_pairs(t, "programme_id", "t")


def programme_title_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate programme titles."""
    return title_near_duplicates(programmes(spark, base_dir))


def top_bigrams(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent consecutive word pairs of synopses (ties by the words)."""
    w = df.filter(F.col("synopsis").isNotNull()).select(words(F.col("synopsis")).alias("w"))
    pairs = w.filter(F.size("w") >= 2).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - 1),
        lambda i: F.struct(F.get(F.col("w"), i - 1).alias("first_word"),
                           F.get(F.col("w"), i).alias("second_word")))).alias("p"))
    counts = pairs.groupBy(F.col("p.first_word").alias("first_word"),
                           F.col("p.second_word").alias("second_word")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("first_word").asc(), F.col("second_word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "first_word", "second_word", F.col("n").cast("bigint"))


# The ten most frequent synopsis bigrams as plain SQL over ``programmes``.
SYNOPSIS_TOP_BIGRAMS_SQL = """
WITH w AS (
    SELECT regexp_extract_all(lower(synopsis), '[\\p{L}\\p{Nd}]+') AS words
    FROM programmes WHERE synopsis IS NOT NULL),
pairs AS (
    SELECT words[i] AS first_word, words[i + 1] AS second_word
    FROM w, range(1, len(words)) AS r(i)),
counted AS (SELECT first_word, second_word, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_word, second_word) AS INTEGER) AS rank,
       first_word, second_word, n
FROM counted
ORDER BY rank
LIMIT 10
"""


def synopsis_top_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent word pairs in synopses."""
    return top_bigrams(programmes(spark, base_dir))
