"""Toxic documents, scored by boosted trees over a few dense features.

A lexicon of words and word beginnings that toxic documents use far more often than others is learned
from labelled documents. A text is then described by how densely it uses them, how close they stand to
words that address someone, and how much it shouts or disguises its words. Isotonic regression turns
the trees' output into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.llm.texts import documents, map_columns, picked
from qoscube.session import checkpoint_root
from qoscube.sources.tables import table_path

#: Labelled documents that the fit uses at most (about), and entries of the lexicon.
FIT_DOCUMENTS = 16_000
ENTRIES = 5_000
#: An entry stands in three toxic documents at least, and is so many times likelier there (as a logarithm).
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 1.6
#: Word beginnings that may become entries, by length; they count where the word goes on.
STEMS = range(4, 11)
#: Words from an entry to one that addresses someone.
NEAR = 5
SECOND_PERSON = frozenset("""you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine
    deiner ihr euch euer usted ustedes tú ti tus vosotros""".split())
#: Signs and digits that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
FEATURES = ("density", "weight", "strongest", "different", "addressed", "capitals", "marks", "shouts", "disguised", "length")

_KIND = np.full(256, 4, np.uint8)  # 0 capital, 1 other ASCII letter, 2 mark, 3 exclamation, 4 the rest
_KIND[65:91], _KIND[97:123] = 0, 1
_KIND[[*range(34, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_KIND[33] = 3
_ADDRESS, _DISGUISED = 100.0, 1000.0


def bare(word: str, keep: Callable[[str], bool] = str.isalpha) -> str:
    """A lower-cased word without what isn't a letter, or another kept character, at its ends."""
    a, b = 0, len(word)
    while a < b and not keep(word[a]):
        a += 1
    while b > a and not keep(word[b - 1]):
        b -= 1
    return word[a:b]


def forms(word: str) -> list[str]:
    """The lexicon entries that a word can match: itself, and its beginnings followed by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


class Words(dict):
    """What each word adds: its weight, and whether it addresses someone or is disguised, as one number."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, raw: str) -> float:
        word = bare(raw, str.isalnum)
        disguised = not word.isalpha() and any(c.isalpha() for c in word)
        if disguised:
            word = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
        value = max((self.lexicon.get(f, 0.0) for f in forms(word)), default=0.0) \
            + _ADDRESS * (word in SECOND_PERSON) + _DISGUISED * disguised
        if len(self) >= 300_000:
            self.clear()
        self[raw] = value
        return value


def describe(text: str, words: Words) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    capitals, letters, marks, shouts, rest = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)], minlength=5).tolist()
    split = text.lower().split()
    n, size = max(1, len(split)), max(1, capitals + letters + marks + shouts + rest)
    values = np.fromiter(map(words.__getitem__, split), np.float64, len(split))
    disguised = values >= _DISGUISED
    values[disguised] -= _DISGUISED
    address = values >= _ADDRESS
    values[address] -= _ADDRESS
    hits = np.flatnonzero(values)
    second = np.append(np.flatnonzero(address), 1 << 40)
    after = np.searchsorted(second, hits)
    near = np.minimum(second[after] - hits, np.where(after > 0, hits - second[after - 1], 1 << 40)) <= NEAR
    return [len(hits) / n, values.sum() / n, values.max(initial=0.0), math.log1p(len({split[i] for i in hits})), near.sum() / n,
            capitals / max(1, capitals + letters), marks / size, shouts / size, disguised.sum() / n, math.log1p(n)]


def featurize(df: DataFrame, lexicon: dict[str, float], text_col: str = "text") -> DataFrame:
    """Replace the text by a column for each of ``FEATURES``; the lexicon is bounded by ``ENTRIES`` and sent to every task."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        words = Words(shared.value)
        return lambda texts: tuple(zip(*(map(float, describe(t or "", words)) for t in texts))) or ((),) * len(FEATURES)

    return map_columns(df, [text_col], ", ".join(f"f_{f} double" for f in FEATURES), start, keep_inputs=False)


def entries(rows: DataFrame) -> DataFrame:
    """Each lexicon entry that a text can match, once per text, with the text's ``half``."""
    def start():
        def work(texts: list[str | None]) -> tuple:
            found = []
            for text in texts:
                own = {bare(w) for w in (text or "").lower().split()}
                found.append(sorted({f for w in own if len(w) > 1 for f in forms(w)}))
            return (found,)

        return work

    return map_columns(rows.select("text", "half"), ["text"], "entries array<string>", start, keep_inputs=False) \
        .select("half", F.explode("entries").alias("entry"))


def learn_lexicons(labelled: DataFrame) -> list[dict[str, float]]:
    """Entries and weights from the texts of half 0, of half 1 and of both.

    The columns are ``text``, ``toxic`` and ``half`` (0 or 1 each). A weight is the log of how much likelier toxic
    texts use the entry. Texts are read once for all three; without both labels, a lexicon is empty.
    """
    total = {(r["half"], r["toxic"]): r["count"] for r in labelled.groupBy("half", "toxic").count().collect()}

    def counted(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("entry").agg(*[F.count_if(F.col("half") == h).alias(f"{name}{h}") for h in (0, 1)])

    used = counted(entries(labelled.where("toxic = 1")), "toxic").where(F.col("toxic0") + F.col("toxic1") >= LEAST_DOCUMENTS).checkpoint()
    other = counted(entries(labelled.where("toxic = 0")).join(used.select("entry"), "entry", "left_semi"), "clean")
    table = used.join(other, "entry", "left").fillna(0).checkpoint()

    def lexicon(halves: tuple[int, ...]) -> dict[str, float]:
        toxic, clean = (sum(total.get((h, y), 0) for h in halves) for y in (1, 0))
        if not toxic or not clean:
            return {}
        count, other = (sum((F.col(f"{name}{h}") for h in halves), F.lit(0)) for name in ("toxic", "clean"))
        weight = F.log((count + 0.5) / (toxic + 1.0)) - F.log((other + 0.5) / (clean + 1.0))
        best = table.where(count >= LEAST_DOCUMENTS).select("entry", count.alias("count"), weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
        return {r["entry"]: min(r["weight"], 50.0) for r in best.orderBy(F.desc(F.col("count") * F.col("weight")), "entry").limit(ENTRIES).collect()}

    return [lexicon(halves) for halves in ((0,), (1,), (0, 1))]


class Scorer:
    """A fitted lexicon, trees and calibration; without both labels in the fit, a constant score."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None, constant: float = 0.0) -> None:
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) for each whole text; null counts as empty, repeated rows score alike.

        Columns named ``score`` or like the features are replaced.
        """
        if self.trees is None:
            return df.withColumn("score", F.lit(float(self.constant)))
        own = [c for c in df.columns if c.lower() != "score"]
        frame = df.select(F.struct(*own).alias("row"), F.col(text_col).alias("text"))
        told = self.trees.transform(_assembled(featurize(frame, self.lexicon)))
        return self.calibration.transform(told).select("row.*", F.col("calibrated").cast("double").alias("score"))


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features").transform(df)


def fit(labelled: DataFrame) -> Scorer:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows without a label don't count.

    Each half of the rows is described by the lexicon of the other half, as new texts are by the whole one.
    A quarter of the rows is kept from the trees for the calibration.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64(*labelled.columns).alias("row")) \
        .withColumn("half", F.pmod("row", F.lit(2))).checkpoint()
    first, second, whole = learn_lexicons(rows)
    described = featurize(rows.where("half = 0"), second).union(featurize(rows.where("half = 1"), first))
    train = _assembled(described.withColumn("label", F.col("toxic").cast("double"))).checkpoint()
    kept = F.pmod(F.shiftright("row", 1), F.lit(4)) == 0
    told = {(r["kept"], r["toxic"]): r["count"] for r in train.groupBy(kept.alias("kept"), "toxic").count().collect()}
    if len(told) < 4:
        toxic = sum(n for (_, y), n in told.items() if y)
        return Scorer({}, constant=toxic / max(1, sum(told.values())))
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.2, seed=1, maxBins=64).fit(train.where(~kept))
    curve = IsotonicRegression(featuresCol="rawPrediction", featureIndex=1, labelCol="label", predictionCol="calibrated")
    return Scorer(whole, trees, curve.fit(trees.transform(train.where(kept)).drop("prediction")))


def sample_labels(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of about ``fit_documents`` documents whose label may be learned from.

    One document in five, by the checksum of its id, is held out of every fit.
    """
    usable = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").distinct()
    some = usable.where(picked(F.xxhash64("doc_id"), fit_documents, usable.count()))
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def held_out() -> Column:
    """Whether a document is kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half."""
    scorer = fit(sample_labels(docs, labels))
    return scorer.score(docs.select(F.struct(*docs.columns).alias("whole")), "whole.text").where("score < 0.5").select("whole.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    scorer = fit(sample_labels(docs, spark.read.parquet(table_path(base_dir, "labels"))))
    return scorer.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
