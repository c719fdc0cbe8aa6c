"""The languages of a document, inferred as a mixture.

Every language is a distribution over hashed byte trigrams, counted on a
bounded sample of labelled documents.  A document's trigrams are explained as
drawn from a mixture of languages: expectation-maximisation estimates the
proportions, and a language joins the set only if it raises the likelihood by
more than a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, remainder_of_id, sample_per_class

UNDETERMINED = "und"
#: Labelled documents per language from which the distributions are counted.
SAMPLE_PER_LANGUAGE = 2_000
BUCKETS = 1 << 15
#: Log-likelihood that one more language must gain, per log of the number of trigrams.
PENALTY = 8.0
#: Trigrams explained at a time, so that a very long text needs no more memory than this.
CHUNK = 1 << 20

#: Lower-cases A-Z, keeps letters and all bytes beyond ASCII, and blanks everything else.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the text's hashed byte trigrams; those of blanks alone are left out."""
    data = np.frombuffer(text.translate(_LETTERS), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.uint32)
        counts += np.bincount(_bucket(part[:-2], part[1:-1], part[2:]), minlength=BUCKETS)
    counts[_BLANK] = 0
    return counts


def _bucket(a, b, c):
    return ((a * 0x9E3779B1 + b * 0x85EBCA6B + c * 0xC2B2AE35) & 0xFFFFFFFF) >> 17


_BLANK = int(_bucket(32, 32, 32))


def has_letter(text: bytes) -> bool:
    if re.search(rb"[A-Za-z]", text):
        return True
    return not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    #: Trigram probabilities and their logarithms, one row per language.
    grams: np.ndarray
    logs: np.ndarray

    def mixture(self, text: bytes | None) -> dict[str, float]:
        """Proportions of the languages in a text, empty if it has no letter."""
        if not self.names or not text or not has_letter(text):
            return {}
        counts = trigram_counts(b" " + text + b" ")
        seen = np.flatnonzero(counts)
        if not seen.size:
            return {}
        n, p = counts[seen].astype(float), self.grams[:, seen]
        alone = self.logs[:, seen] @ n
        chosen, share, best = [int(alone.argmax())], np.ones(1), alone.max()
        if len(self.names) > 1:
            for other in np.argsort(-_proportions(n, p, 4), kind="stable"):
                if other in chosen:
                    continue
                both = p[[*chosen, other]]
                tried = _proportions(n, both, 8)
                gained = float(np.log(tried @ both) @ n)
                if gained - best <= PENALTY * np.log(n.sum() + 1):
                    continue
                chosen, share, best = [*chosen, int(other)], tried, gained
        return {self.names[i]: float(s) for i, s in zip(chosen, share)}


def _proportions(n: np.ndarray, p: np.ndarray, rounds: int) -> np.ndarray:
    """Expectation-maximisation of the mixing proportions of the languages in the rows of ``p``."""
    share, total = np.full(len(p), 1 / len(p)), n.sum()
    for _ in range(rounds):
        share = share * (p @ (n / (share @ p))) / total
    return share


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count each language's trigrams on about ``per_language`` documents with ``lang`` and ``text``."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sample, _ = sample_per_class(rows, "lang", "doc_id", per_language)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang").text:
                counts = sum(trigram_counts(b" " + t + b" ") for t in texts)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    grams = (sample.select("lang", F.col("text").cast("binary").alias("text"))
             .mapInPandas(count, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(grams.lang.unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[grams.lang.map(names.index).astype(int), grams.gram] += grams.n
    table /= table.sum(axis=1, keepdims=True)
    return LanguageModel(names, table, np.log(table))


def language_of(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """A struct for each text: main language ``lang``, its share as ``score``, and all ``languages``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, languages map<string,double>")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shared.value.mixture(t) for t in part]
            top = [max(m.items(), key=lambda x: x[1]) if m else (UNDETERMINED, 0.0) for m in found]
            yield pd.DataFrame({"lang": [x for x, _ in top], "score": [min(1.0, s) for _, s in top],
                                "languages": found})

    return predict.asNondeterministic()(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and the mixture ``languages`` of every document.

    A null text, one without any letter, and every text if no language was
    learned get ``und`` with score 0.  Only the text decides; repeated rows
    come back repeated and other columns are ignored.
    """
    return (docs.select("doc_id", language_of(model, F.col("text"), docs.sparkSession).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned without the third of them that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder_of_id("doc_id", 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language; a missing ``lang`` is filled with the one found.

    Null texts and texts without any letter go.  If no document has a ``lang``
    to learn from, all others stay as they are.  Repeated rows stay repeated,
    and an empty table stays empty.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language_of(model, F.col("text"), docs.sparkSession).getField("lang"))
    return (found.where(F.col("_language") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns))
