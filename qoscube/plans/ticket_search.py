"""Finding help in past care tickets: similar cases, and words that customers use alike."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.text import words
from qoscube.operators.neighbours import nearest_of_each
from qoscube.operators.similar_texts import most_similar
from qoscube.plans.text_models import SEED, tfidf, tickets
from qoscube.session import checkpoint_root


def similar_cases(cases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` solved tickets whose descriptions are most like that of each open one.

    A ticket is open while ``closed_at`` is null. Open tickets that share no term with a solved one give no rows.
    """
    weights = tfidf(cases).select(F.col("ticket_id").alias("id"), "term", F.col("tfidf").alias("weight"))
    of = lambda state: weights.join(cases.filter(state).select(F.col("ticket_id").alias("id")), "id", "left_semi")
    return most_similar(of(F.col("closed_at").isNull()), of(F.col("closed_at").isNotNull()), k).select(
        F.col("id").alias("ticket_id"), "rank", F.col("similar_id").alias("similar_ticket_id"), "similarity")


def ticket_similar_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each open care ticket, the five solved tickets with the most similar description."""
    return similar_cases(tickets(spark, base_dir))


def word_neighbours(texts: DataFrame, k: int = 40, vector_size: int = 100, window: int = 5, min_count: int = 5,
                    rounds: int = 10, partitions: int = 4) -> DataFrame:
    """Each word's vector and its ``k`` nearest words, learned from the ``description`` of all rows.

    A vector is learned from the words at most ``window`` places away. Words that occur fewer than ``min_count``
    times have none; if no word occurs as often, there are no rows. Null texts count as empty.
    """
    checkpoint_root(texts.sparkSession)
    docs = texts.select(F.coalesce(words(F.col("description")), F.array().cast("array<string>")).alias("tokens")).persist()
    common = docs.select(F.explode("tokens").alias("word")).groupBy("word").count().filter(F.col("count") >= min_count)
    if common.isEmpty():
        vectors = common.select("word", F.array().cast("array<double>").alias("vector"))
    else:
        longest = docs.agg(F.max(F.size("tokens"))).first()[0]  # so that no text is cut
        model = Word2Vec(vectorSize=vector_size, windowSize=window, minCount=min_count, maxIter=rounds, numPartitions=partitions,
                         maxSentenceLength=longest, seed=SEED, inputCol="tokens", outputCol="mean").fit(docs)
        vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector")).checkpoint()
    docs.unpersist()
    near = nearest_of_each(vectors.select(F.col("word").alias("id"), F.col("vector").alias("vec")), k)
    return near.withColumnRenamed("query", "word").join(vectors, "word").select("word", "rank", "neighbour", "similarity", "vector")


def ticket_word_vectors_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 40 nearest words of every word in care tickets, with its vector."""
    return word_neighbours(tickets(spark, base_dir))
