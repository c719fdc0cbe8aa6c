"""Training documents that contain passages of a benchmark, found with spaced seeds.

A seed is a mask laid over eight words that ignores two of them.  Document and
benchmark positions meet on the hash of the words that a mask keeps, so a
replaced word under an ignored position does not hide a passage.  The two
masks are chosen so that any window of 13 words with up to two replaced words
holds at least one intact seed.  Around every hit the aligned words are then
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import broadcast_if_small, read_table

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
#: Words that a passage must share in line, and the part of them that may be replaced.
WINDOW = 13
REPLACED = 0.2
#: Words from which on an item is sought. A shorter one is in many clean texts by chance.
SHORTEST = 4


def word_hashes(text: Column) -> Column:
    """The text's words in lower case, without punctuation, as 64-bit hashes."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, key: str, lengths: list[int], whole: bool) -> DataFrame:
    """One row per position and seed: ``key``, ``words``, ``at`` and the ``seed``.

    A seed is a mask's, or the hash of as many words as one of ``lengths``,
    those of items too short for a mask.  With ``whole`` a text of such a
    length has just one seed, over all its words.
    """
    words = texts.select(key, word_hashes(F.col("text")).alias("words"))
    least = min([SPAN, *lengths])
    placed = words.select("*", F.explode(F.when(F.size("words") >= least, F.sequence(F.lit(0), F.size("words") - least))).alias("at"))
    seeds = [F.xxhash64(F.lit(i), *(F.get("words", F.col("at") + o) for o in mask)) for i, mask in enumerate(MASKS)]
    if not lengths:
        return placed.select("*", F.explode(F.array(*seeds)).alias("seed"))
    seeds = [F.when(F.col("at") + SPAN <= F.size("words"), seed) for seed in seeds]
    seeds += [F.when(F.size("words") == n if whole else F.col("at") + n <= F.size("words"),
                     F.xxhash64(F.lit(-n), *(F.get("words", F.col("at") + o) for o in range(n)))) for n in lengths]
    return placed.select("*", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def _near_seeds(seeds: DataFrame) -> DataFrame:
    """``seeds`` with only those ``words`` that a passage around the seed can hold; ``off`` is the seed's place in them."""
    around = WINDOW - SPAN
    return seeds.withColumn("off", F.least("at", F.lit(around))).withColumn(
        "words", F.expr(f"slice(words, at - off + 1, off + {WINDOW})"))


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where a document holds a passage of a benchmark item.

    A passage is 13 words in line of which at most a fifth are replaced.  An
    item of 8 to 12 words must be there whole, and some of its words may be
    replaced; one of fewer words, but at least ``shortest``, must be there word for word.  ``seed_hits`` counts the
    confirmed seeds and ``first_word`` is the document position of the first.
    Null texts and shorter items match nothing, repeated rows count once per id, and
    other columns are ignored.  The benchmark's seeds are broadcast only while
    their measured size is small; beyond that both sides are shuffled.
    """
    size = F.size(word_hashes(F.col("text")))
    # At most one row for each length below a mask's.
    lengths = sorted(r[0] for r in benchmark.select(size.alias("n")).where(F.col("n").between(shortest, SPAN - 1)).distinct().collect())
    items = broadcast_if_small(_near_seeds(_seeds(benchmark, "item_id", lengths, True)).select(
        "item_id", F.col("words").alias("item"), F.col("at").alias("item_at"), F.col("off").alias("item_off"), "seed").distinct())
    hits = _near_seeds(_seeds(docs, "doc_id", lengths, False)).join(items, "seed")
    # A column, not a filter: a filter would become part of the join and slow down every seed.
    checked = hits.select("doc_id", "item_id", "at", F.expr(f"""
        exists(
          sequence(0, {WINDOW - SPAN}),
          back -> off >= back AND item_off >= back
            AND off - back + least({WINDOW}, size(item)) <= size(words)
            AND item_off - back + least({WINDOW}, size(item)) <= size(item)
            AND aggregate(
                  sequence(0, least({WINDOW}, size(item)) - 1), 0,
                  (same, i) -> same + int(get(words, off - back + i) = get(item, item_off - back + i)))
                >= ceil({1 - REPLACED} * least({WINDOW}, size(item))))""").alias("same"))
    return (checked.groupBy("doc_id", "item_id")
            .agg(F.count_if("same").alias("seed_hits"), F.min(F.when(F.col("same"), F.col("at"))).alias("first_word"))
            .where("seed_hits > 0"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against all benchmark items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Null texts and rows without doc_id stay; rows that repeat a doc_id go
    together.  An empty benchmark drops nothing.
    """
    leaked = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(docs.columns)
