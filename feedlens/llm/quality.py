"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, but junk often fills only parts of one.  A
document is a bag of passages; each is encoded from its character n-grams and
its make-up, a gated attention learns from the document labels which passages
matter, and the weighted passage representation is scored.

Labelled junk need not include words in senseless order.  So good training
documents are also shown with the words of each passage shuffled, as bad ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, remainder_of_id, sample_per_class

PASSAGE_WORDS = 64
#: Labelled documents of each class on which the classifier is trained.
SAMPLE_PER_CLASS = 2_000
#: Passages by which a longer training document is represented, evenly spread over it.
PASSAGES_PER_DOCUMENT = 32
WIDTH = 12
#: Places that the hashed character 3-grams share.
BUCKETS = 1 << 16
#: N-grams that describe a passage: half tell good from bad documents best, half good from shuffled ones.
TELLING = 256
#: Standard errors by which an n-gram's shares in two classes must differ. Where order makes no such difference, it isn't judged.
CERTAIN = 5

#: Classes of bytes whose shares describe a passage.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".,;:", b"!?", b"|",
          b"#$%&*+<=>@\\^_`{}~/", b"'\"()[]-"]
_CLASS = np.full(256, len(_KINDS), np.uint8)
for _i, _kind in enumerate(_KINDS):
    _CLASS[list(_kind)] = _i
SHAPES = len(_KINDS) + 4
FEATURES = SHAPES + TELLING

BAD, GOOD, SHUFFLED = 0, 1, 2


def passages(text: bytes | None) -> list[list[bytes]]:
    """The words of a text, 64 to a passage; at least one passage."""
    words = (text or b"").split()
    return [words[i:i + PASSAGE_WORDS] for i in range(0, max(1, len(words)), PASSAGE_WORDS)]


def shuffled(parts: list[list[bytes]]) -> list[list[bytes]]:
    """The same passages with the words of each in another order, always the same one."""
    draw = np.random.default_rng(sum(map(len, parts)))
    return [[part[i] for i in draw.permutation(len(part))] for part in parts]


def ngrams(data: np.ndarray) -> np.ndarray:
    """The bucket of every 3-gram of ``data``."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def describe(parts: list[list[bytes]], place: np.ndarray) -> np.ndarray:
    """One row per passage: its shape, and which of the telling n-grams it has.

    The shape is the shares of character classes, distinct words, word length
    and passage length.  ``place`` gives each bucket's position among the
    telling n-grams, or ``TELLING`` if it isn't one.
    """
    rows = np.zeros((len(parts), FEATURES + 1), np.float32)
    for row, part in zip(rows, parts):
        if part:
            data = np.frombuffer(b" ".join(part), np.uint8)
            row[:len(_KINDS) + 1] = np.bincount(_CLASS[data], minlength=len(_KINDS) + 1) / len(data)
            row[SHAPES - 3:SHAPES] = len(set(part)) / len(part), min(len(data) / len(part), 40) / 10, len(part) / PASSAGE_WORDS
            row[SHAPES + place[ngrams(data)]] = 1
    return rows[:, :-1]


@dataclass(frozen=True)
class QualityModel:
    """``encode`` makes a passage vector, ``gate`` and ``tanh`` its attention, ``out`` the score of the document.

    ``place`` names the n-grams that passages are described by.
    """

    parameters: dict[str, np.ndarray]
    place: np.ndarray

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Probability of good quality for each document."""
        bags = [np.concatenate([_encode(self.parameters, describe(parts[i:i + 1024], self.place)) for i in range(0, len(parts), 1024)])
                for parts in map(passages, texts)]
        if not bags:
            return np.zeros(0)
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return 1 / (1 + np.exp(-np.clip(_attend(self.parameters, np.concatenate(bags), starts)["z"], -50, 50)))


def _encode(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    encode = p["encode"] / p["spread"][:, None]
    return np.tanh(x @ encode + (p["encode_bias"] - p["mean"] @ encode))


def _attend(p: dict[str, np.ndarray], h: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Attention, weighted passage vector and score of the documents whose encoded passages begin at ``starts``."""
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(h))))
    t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    a = (t * g) @ p["attend"]
    a = np.exp(a - np.maximum.reduceat(a, starts)[bag])
    a /= np.add.reduceat(a, starts)[bag]
    whole = np.add.reduceat(a[:, None] * h, starts)
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "whole": whole, "z": whole @ p["out"] + p["out_bias"]}


def _slopes(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, error: np.ndarray, f: dict) -> dict[str, np.ndarray]:
    """Derivatives of the loss, given each document's ``error`` and the values of the forward pass."""
    to_whole = error[:, None] * p["out"]
    per_passage = to_whole[f["bag"]]
    to_a = (per_passage * f["h"]).sum(axis=1)
    to_a = f["a"] * (to_a - np.add.reduceat(f["a"] * to_a, starts)[f["bag"]])
    both = to_a[:, None] * p["attend"]
    to_t, to_g = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
    to_h = (f["a"][:, None] * per_passage + to_t @ p["tanh"].T + to_g @ p["gate"].T) * (1 - f["h"] ** 2)
    to_encode = (x.T @ to_h.astype(x.dtype) - np.outer(p["mean"], to_h.sum(axis=0))) / p["spread"][:, None]
    return {"encode": to_encode, "encode_bias": to_h.sum(axis=0),
            "tanh": f["h"].T @ to_t, "gate": f["h"].T @ to_g, "attend": (f["t"] * f["g"]).T @ to_a,
            "out": f["whole"].T @ error, "out_bias": error.sum()}


def train(bags: list[np.ndarray], good: np.ndarray, weight: np.ndarray, rounds: int = 300, step: float = 0.01) -> dict[str, np.ndarray]:
    """Fit all layers together by Adam on the weighted log-loss of the document labels."""
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
    draw = np.random.default_rng(7)
    random = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    # N-grams that few passages have must not weigh more than common ones.
    p = {"encode": random(FEATURES, WIDTH), "encode_bias": np.zeros(WIDTH), "tanh": random(WIDTH, WIDTH),
         "gate": random(WIDTH, WIDTH), "attend": random(WIDTH), "out": random(WIDTH), "out_bias": np.zeros(()),
         "mean": x.mean(axis=0), "spread": np.append(x[:, :SHAPES].std(axis=0) + 1e-3, np.ones(TELLING)).astype(np.float32)}
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    for t in range(1, rounds + 1):
        f = _attend(p, _encode(p, x), starts)
        error = (1 / (1 + np.exp(-np.clip(f["z"], -50, 50))) - good) * weight
        for k, slope in _slopes(p, x, starts, error, f).items():
            slope = slope + 1e-4 * p[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            p[k] = (p[k] - step * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.999 ** t)) + 1e-8)).astype(np.float32)
    return p


def _variants(kind: int, text: bytes) -> list[tuple[int, list[list[bytes]]]]:
    """A training document's passages, and those of its shuffled copy if it is good and fills a passage."""
    parts = passages(text)
    if len(parts) > PASSAGES_PER_DOCUMENT:
        parts = [parts[i] for i in np.linspace(0, len(parts) - 1, PASSAGES_PER_DOCUMENT).astype(int)]
    return [(kind, parts)] + ([(SHUFFLED, shuffled(parts))] if kind == GOOD and len(parts[0]) == PASSAGE_WORDS else [])


def telling_ngrams(sample: DataFrame) -> np.ndarray:
    """The position of every bucket among the ``TELLING`` n-grams, or ``TELLING``.

    An n-gram counts by the share of a document's passages that have it, in
    thousandths.  The n-grams are counted where the documents are; the driver
    gets one number per class and bucket.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            there = np.zeros((3, BUCKETS + 1), np.int64)
            for quality, text in zip(part.quality, part.text):
                for kind, bag in _variants(quality, text):
                    found = np.zeros(BUCKETS, np.int32)
                    for words in filter(None, bag):
                        found[np.unique(ngrams(np.frombuffer(b" ".join(words), np.uint8)))] += 1
                    there[kind, :-1] += found * 1000 // len(bag)
                    there[kind, -1] += 1000  # the last place counts the documents
            kind, gram = np.nonzero(there)
            yield pd.DataFrame({"kind": kind, "gram": gram, "n": there[kind, gram]})

    counted = (sample.select("quality", "text").mapInPandas(count, "kind int, gram int, n long")
               .groupBy("kind", "gram").agg(F.sum("n").alias("n")).toPandas())
    there = np.zeros((3, BUCKETS + 1))
    there[counted.kind, counted.gram] = counted.n / 1000
    documents = there[:, -1:] + 1
    share = (there[:, :-1] + 0.5) / documents
    place = np.full(BUCKETS, TELLING, np.int32)
    for at, other in ((0, BAD), (TELLING // 2, SHUFFLED)):
        both = (share[GOOD] * documents[GOOD] + share[other] * documents[other]) / (documents[GOOD] + documents[other])
        certain = np.abs(share[GOOD] - share[other]) / np.sqrt(both * (1.001 - both) * (1 / documents[GOOD] + 1 / documents[other]))
        certain[place < TELLING] = 0
        best = np.argsort(-certain, kind="stable")[:TELLING // 2]
        best = best[certain[best] > CERTAIN]
        place[best] = np.arange(at, at + len(best))
    return place


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on about ``per_class`` good and as many bad documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); unlabelled
    documents are not used.  Without any labelled text every score is 0.5.
    """
    chosen, sizes = sample_per_class(
        labels.where("quality IN (0, 1)").select("doc_id", "quality"), "quality", "doc_id", per_class)
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id"))
    place = telling_ngrams(sample)

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, quality, text in zip(part.doc_id, part.quality, part.text):
                for kind, bag in _variants(quality, text):
                    x = describe(bag, place)
                    rows.append((doc_id, kind, x[:, :SHAPES].tobytes(), np.packbits(x[:, SHAPES:] > 0, axis=1).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "kind", "shapes", "grams"])

    rows = sample.mapInPandas(encode, "doc_id long, kind int, shapes binary, grams binary").toPandas()
    rows = rows.sort_values(["doc_id", "kind", "shapes"])  # the order in which rows arrive must not change the sums
    bags = [np.hstack([np.frombuffer(shapes, np.float32).reshape(-1, SHAPES),
                       np.unpackbits(np.frombuffer(grams, np.uint8)).reshape(-1, TELLING).astype(np.float32)])
            for shapes, grams in zip(rows.shapes, rows.grams)]
    if not bags:
        return QualityModel(train([np.zeros((1, FEATURES), np.float32)], np.array([0.5]), np.ones(1), rounds=1, step=0.0), place)
    kind = rows.kind.to_numpy()
    share = sizes.get(1, 0) / sum(sizes.values())
    # Each class weighs as much as it does among all labelled documents, and shuffled ones a tenth of the good.
    weight = np.choose(kind, [(1 - share) / max(1, np.sum(kind == BAD)), share / max(1, np.sum(kind == GOOD)),
                              share / 10 / max(1, np.sum(kind == SHUFFLED))])
    return QualityModel(train(bags, (kind == GOOD).astype(float), weight), place)


def quality_of(model: QualityModel, text: Column, spark: SparkSession) -> Column:
    """The probability that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(np.concatenate(
                [np.zeros(0), *(shared.value.score(part[i:i + 256]) for i in range(0, len(part), 256))]))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document.

    A null or empty text is one empty passage.  Repeated rows come back
    repeated; other columns are ignored.
    """
    scored = docs.select("doc_id", quality_of(model, F.col("text"), docs.sparkSession).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned without the quarter of them that is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(remainder_of_id("doc_id", 4) != 2))
    return score_quality(docs, model).select(
        "doc_id", (remainder_of_id("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
