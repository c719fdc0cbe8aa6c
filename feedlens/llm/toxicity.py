"""Toxic documents by a linear classifier over character n-grams.

A text is the set of its hashed byte n-grams.  Each n-gram counts by its naive
Bayes log-count ratio between toxic and clean training texts, and a logistic
regression learns the weights on top of these ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, remainder_of_id, sample_per_class

ORDERS = (5, 7)
BUCKETS = 1 << 18
#: Labelled documents of each class on which the classifier is trained.
SAMPLE_PER_CLASS = 3_000
#: Standard errors by which an n-gram's log-count ratio must differ from zero to be used.
CERTAIN = 3.5
#: Bytes of a text that are hashed at a time.
CHUNK = 1 << 20

#: Lower-cases A-Z, keeps letters, digits and all bytes beyond ASCII, and blanks everything else.
_PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def ngrams(text: bytes | None) -> np.ndarray:
    """The distinct buckets of the text's n-grams, words being set apart by one blank."""
    data = np.frombuffer(b" " + b" ".join((text or b"").translate(_PLAIN).split()) + b" ", np.uint8)
    last, found = np.full(BUCKETS, -1, np.int32), []
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK + max(ORDERS) - 1].astype(np.uint32)
        rolling, parts = np.zeros(len(part), np.uint32), []
        for n in range(1, max(ORDERS) + 1):
            rolling = rolling[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:]
            if n in ORDERS:
                parts.append((rolling * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(14))
        grams = np.concatenate(parts)
        # Of equal n-grams only the one written last finds its own position.
        place = np.arange(len(grams), dtype=np.int32)
        fresh = last[grams] == -1
        last[grams] = place
        found.append(grams[fresh & (last[grams] == place)])
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes | None) -> float:
        """Probability that a text is toxic."""
        grams = ngrams(text)
        z = self.intercept + self.weights[grams].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on about ``per_class`` toxic and as many clean documents.

    The n-grams are counted where the documents are; only those that tell the
    classes apart reach the driver.  ``labels`` has ``doc_id`` and ``toxic``;
    unlabelled documents are not used.  With one class alone every text gets that class's share.
    """
    chosen, sizes = sample_per_class(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "toxic", "doc_id", per_class)

    def gram_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for toxic, texts in part.groupby("toxic").text:
                there = np.zeros(BUCKETS + 1, np.int64)
                there[BUCKETS] = len(texts)  # the last place counts the documents
                for text in texts:
                    there[ngrams(text)] += 1
                seen = np.flatnonzero(there)
                yield pd.DataFrame({"toxic": toxic, "gram": seen, "n": there[seen]})

    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id"))
    counted = (sample.select("toxic", "text").mapInPandas(gram_counts, "toxic int, gram int, n long")
               .groupBy("toxic", "gram").agg(F.sum("n").alias("n")).toPandas())
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if counted.toxic.nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    there = np.ones((2, BUCKETS + 1))
    there[counted.toxic, counted.gram] += counted.n
    there, documents = there[:, :-1], there[:, -1]
    ratio = np.log(there[1] / documents[1]) - np.log(there[0] / documents[0])
    ratio[np.abs(ratio) < CERTAIN * np.sqrt(1 / there[1] + 1 / there[0])] = 0

    @F.pandas_udf("array<int>")
    def telling(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([g[ratio[g] != 0].astype(np.int32) for g in map(ngrams, part)])

    rows = sample.select("doc_id", "toxic", telling("text").alias("grams")).toPandas()
    rows = rows.sort_values("doc_id")  # the order in which rows arrive must not change the sums
    toxic, lengths = rows.toxic.to_numpy(float), rows.grams.map(len).to_numpy()
    grams, row = np.concatenate(rows.grams.to_list()).astype(np.int32), np.repeat(np.arange(len(rows)), lengths)
    # Each class weighs as much as it does among all labelled documents.
    weight = np.where(toxic == 1, share / np.mean(toxic == 1), (1 - share) / np.mean(toxic == 0)) / len(toxic)
    weights, intercept = _logistic(grams, row, ratio[grams] / 10, toxic, weight)
    return ToxicityModel(weights * ratio / 10, intercept)


def _logistic(column: np.ndarray, row: np.ndarray, value: np.ndarray, label: np.ndarray, weight: np.ndarray,
              rounds: int = 150, step: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by Adam, starting from equal weights."""
    w = np.append(np.ones(BUCKETS), 0.0)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        z = np.bincount(row, w[column] * value, len(label)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - label) * weight
        slope = np.append(np.bincount(column, error[row] * value, BUCKETS), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= step * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def toxicity_of(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """The probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([shared.value.score(t) for t in part], dtype=float)

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document.

    Null and empty texts get the score of a text without n-grams.  Repeated
    rows come back repeated; other columns are ignored.
    """
    scored = docs.select("doc_id", toxicity_of(model, F.col("text"), docs.sparkSession).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned without the fifth of them that is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(remainder_of_id("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder_of_id("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
