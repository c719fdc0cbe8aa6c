"""Near-duplicate documents by SimHash, with candidates filtered along a ring of segments.

A pair of fingerprints within ``d`` bits is found without comparing all pairs.
The 64 bits form a ring of ``d + 1`` segments.  By the pigeonring principle
some segment starts a chain along which the differing bits, summed over the
first 1, 2, 3 ... segments, stay within 0, 1, 2 ... bits.  So the first
segment is equal, and of the next segment at least one half is: these two
together are the key under which fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import smallest_reachable
from feedlens.llm.tables import broadcast_if_small, read_table
from feedlens.session import ensure_checkpointing

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one key that a task compares at once; larger groups are split into pairs of blocks.
BLOCK = 16_384


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle_words)))
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else iter([b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    while (part := np.fromiter(islice(hashes, 32_768), np.uint64)).size:
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += part.size
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every document's whole text."""

    @F.pandas_udf("long")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([simhash(t, shingle_words) for t in part], dtype="int64")

    return docs.select("doc_id", column(F.col("text").cast("binary")).alias("fingerprint"))


def ring(max_bits: int) -> list[tuple[int, int]]:
    """Offset and width of each segment of the ring."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _linked(one: np.uint64, others: np.ndarray, masks: list[np.uint64]) -> np.ndarray:
    """Which of ``others`` stay within the budgets 0, 1, 2 ... of ``masks``, the chain's growing prefixes.

    The last mask holds all 64 bits, so its budget is the full Hamming check.
    """
    near = np.arange(len(others))
    for budget, mask in enumerate(masks):
        near = near[np.bitwise_count((others[near] ^ one) & mask) <= budget]
    return near


def _stars(prints: np.ndarray, docs: np.ndarray, masks: list[np.uint64]) -> list[tuple[int, int]]:
    """Links from every connected member of a group to the smallest id it reaches within the group."""
    links, left = [], np.arange(len(prints))
    while left.size > 1:
        found, todo, left = [left[0]], [left[0]], left[1:]
        while todo and left.size:
            hit = _linked(prints[todo.pop()], prints[left], masks)
            if hit.size:
                found.extend(left[hit])
                todo.extend(left[hit])
                left = np.delete(left, hit)
        if len(found) > 1:
            members = docs[found]
            low = int(members.min())
            links.extend((int(x), low) for x in members if x != low)
    return links


def near_links(classes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids whose fingerprints are within ``max_bits``, directly or not.

    ``classes`` has one row per distinct ``fingerprint`` with an ``id``.  A
    group that shares a key yields at most one link per member, never all its
    pairs.  A group of more than ``block`` members is cut into blocks, and
    every two blocks meet in a task of their own.
    """
    segments, keys, chains = ring(max_bits), [], []
    bits = lambda at, width: F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1))
    for i, (at, width) in enumerate(segments):
        order = segments[i:] + segments[:i]
        masks = list(np.cumsum([((1 << w) - 1) << a for a, w in order], dtype=np.uint64))
        next_at, next_width = order[1]
        half = next_width // 2
        for part, (a, w) in enumerate(((next_at, half), (next_at + half, next_width - half))):
            keys.append(F.struct(F.lit(2 * i + part).alias("way"), bits(at, width).alias("first"),
                                 bits(a, w).alias("second")))
            chains.append(masks)

    keyed = classes.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("id").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = (keyed.join(sizes, "key")
           .select("key", "id", "fingerprint", own.alias("own"),
                   F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
           .groupBy(F.struct("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
                    .alias("meeting"))
           .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members")))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(ways: pd.Series, prints: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.asarray(p).view(np.uint64), np.asarray(d), chains[w])]
                          for w, p, d in zip(ways, prints, ids)], dtype=object)

    return met.select(F.inline(links("meeting.key.way", "members.fingerprint", "members.id"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` (1 or more).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the group.  A null or blank text has fingerprint
    zero and links like any other.  A repeated row comes back as often as it
    is there.  A row without doc_id gets the group of its fingerprint and
    links nothing by itself.  Other columns are ignored.
    """
    ensure_checkpointing(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = smallest_reachable(near_links(classes.where("id IS NOT NULL"), max_bits))
    known = classes.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest doc_id of every near-duplicate group.

    Rows that repeat a doc_id are one document and stay together; rows
    without doc_id stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)
