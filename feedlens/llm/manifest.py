"""A Merkle manifest of a corpus: one root over all sources, and a proof for every document.

Leaves are ordered by doc_id within their source, yet no source is sorted.  A
bitmap of the ids, merged per source from 64-bit words of which empty ones are
never stored, gives every leaf its place: the ones in earlier words, which a
directory of running counts holds, plus those below its own bit.  Leaves that
share a block of places then fill the slots of one array, in which several
levels of the tree are hashed at once; the blocks' tops are the leaves of the
next round.  Proofs come back down the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpointing

#: Nodes that are hashed together into the node above them.
RUN = 3
#: Levels hashed within one block, so a block holds up to 3^6 = 729 nodes.
LEVELS = 6
BLOCK = RUN ** LEVELS
#: Bitmap words (2^15) whose running counts one task adds up.
DIRECTORY_BITS = 15


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns in order: ``-`` for a null, else the value as text after its byte count and a colon."""
    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def running_counts(words: DataFrame, low: int, high: int) -> DataFrame:
    """``words`` (``tree``, ``word``, ``ones``) with the ones ``before`` each word in its tree and in ``total``.

    ``low`` and ``high`` are the outermost words.  A wide range is counted by
    stretches of 2^15 words first, so no task orders more words than that.
    """
    if high - low < 1 << DIRECTORY_BITS:
        whole = Window.partitionBy("tree")
        earlier = whole.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        return words.select("tree", "word", F.coalesce(F.sum("ones").over(earlier), F.lit(0)).alias("before"),
                            F.sum("ones").over(whole).alias("total"))
    stretch = F.shiftright("word", DIRECTORY_BITS)
    above = running_counts(words.groupBy("tree", stretch.alias("word")).agg(F.sum("ones").alias("ones")),
                           low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", "stretch").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return (words.withColumn("stretch", stretch)
            .withColumn("inside", F.coalesce(F.sum("ones").over(earlier), F.lit(0)))
            .join(above.withColumnRenamed("word", "stretch"), ["tree", "stretch"])
            .select("tree", "word", (F.col("before") + F.col("inside")).alias("before"), "total"))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """The ``place`` of every leaf by id within its tree, and the tree's number of ``nodes``.

    ``leaves`` has ``tree``, ``id``, ``leaf`` and ``rest``, all sortable.
    Rows equal in all of them become one; different rows with one id share a place.
    """
    words = (leaves.groupBy("tree", F.shiftright("id", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 AS int))")).alias("bits"),
                  F.collect_set(F.struct("id", "leaf", "rest")).alias("members"))
             .checkpoint())
    low, high = words.agg(F.min("word"), F.max("word")).first()
    counts = running_counts(words.select("tree", "word", F.bit_count("bits").cast("long").alias("ones")),
                            low or 0, high or 0)
    lower = F.expr("bit_count(shiftleft(shiftleft(bits, 63 - cast(id & 63 AS int)), 1))")
    return (words.join(counts, ["tree", "word"])
            .select("tree", "bits", "before", F.col("total").alias("nodes"), F.inline("members"))
            .select("tree", (F.col("before") + lower).alias("place"), "nodes", "leaf", "rest"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes gathered into blocks, with the hashes of each level in ``level0`` to ``level6``.

    A tree that fits one block ends at its single top; blocks of larger trees rise by all levels.
    """
    blocks = (nodes.groupBy("tree", "nodes", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct(
                  (F.col("place") % BLOCK).cast("int").alias("slot"), "leaf", "rest"))).alias("members"))
              .withColumn("level0", F.expr(
                  "transform(filter(members, (m, i) -> i = 0 OR members[i - 1].slot <> m.slot), m -> m.leaf)")))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.expr(
            f"CASE WHEN nodes <= {RUN ** k} THEN level{k} ELSE transform(sequence(0, (size(level{k}) - 1) div {RUN}), "
            f"i -> sha2(array_join(slice(level{k}, cast(i AS int) * {RUN} + 1, {RUN}), ''), 256)) END"))
    return blocks.checkpoint()


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of blocks from the nodes up, and the one top ``leaf`` of every tree."""
    rounds = []
    while True:
        blocks = _blocks(nodes)
        rounds.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                              F.col(f"level{LEVELS}")[0].alias("leaf"), F.lit(0).alias("rest"))
        if (nodes.agg(F.max("nodes")).first()[0] or 1) == 1:
            return rounds, nodes


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaf``, ``rest`` and ``path`` of the lowest nodes.

    ``above`` holds the ``path`` from every tree's top on, and ``top``, which is passed down.
    A path has one step a level: the hashes ``left`` and ``right`` of the node in its run.
    """
    steps = [f"CASE WHEN nodes > {RUN ** k} THEN named_struct("
             f"'left', array_join(slice(level{k}, m.slot div {RUN ** (k + 1)} * {RUN} + 1, m.slot div {RUN ** k} % {RUN}), ''), "
             f"'right', array_join(slice(level{k}, m.slot div {RUN ** k} + 2, {RUN - 1} - m.slot div {RUN ** k} % {RUN}), '')) END"
             for k in range(LEVELS)]
    for blocks in reversed(rounds):
        found = blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"]).select(
            "tree", "block", "top", F.expr(
                f"inline(transform(members, m -> struct(m.slot AS slot, m.leaf AS leaf, m.rest AS rest, "
                f"concat(filter(array({', '.join(steps)}), s -> s IS NOT NULL), path) AS path)))"))
        above = found.select("tree", (F.col("block") * BLOCK + F.col("slot")).alias("place"), "top", "path")
    return found.select("leaf", "rest", "path", "top")


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """Place ``leaves`` in one tree per source under a common root, and return the way from each leaf to it.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (a digest as text) and any
    further columns that can be sorted, which come back.  Added are ``path``,
    one step a level with the joined hashes to the ``left`` and ``right`` in
    its run of three, ``subroot`` of the source, and ``root``.

    A null source is a source of its own, before all others.  Equal rows are
    one leaf and come back once.  Of different rows that share source and
    doc_id, the smallest leaf counts; the others get its path, which does not
    lead from them to the root.  Rows without doc_id have no place: their
    ``path`` and ``subroot`` are null.  Without leaves there is no row.
    """
    ensure_checkpointing(leaves.sparkSession)
    # Sorts like the source's bytes, with null first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").alias("id"), "leaf", F.struct(*leaves.columns).alias("rest"))
    rounds, subroots = _grow(place_leaves(rows.where("id IS NOT NULL")))

    # One row per source, so this order is as small as the list of sources.
    sources = subroots.select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
                              F.count("tree").over(Window.partitionBy()).alias("nodes"), "leaf", F.struct("tree").alias("rest"))
    source_rounds, roots = _grow(sources)
    root = roots.select("leaf").first()
    start = roots.select("tree", "place", F.lit("").alias("top"),
                         F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("path"))
    above = _descend(source_rounds, start).select("rest.tree", F.lit(0).cast("long").alias("place"), "path", F.col("leaf").alias("top"))
    placed = _descend(rounds, above).select("rest.*", "path", F.col("top").alias("subroot"))
    lost = leaves.where("doc_id IS NULL").select("*", F.lit(None).alias("path"), F.lit(None).cast("string").alias("subroot"))
    return placed.unionByName(lost).withColumn("root", F.lit(root and root[0]).cast("string"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root to which ``path`` leads from the digest in column ``leaf``."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify_received(docs: DataFrame) -> DataFrame:
    """Check received texts against the manifest of the published documents.

    ``docs`` has the published columns and ``received_text``.  Returns
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over all
    hashes of the path in order), ``folded_root`` (where the path leads from
    the received document) and ``verified``.  Any column may be null; see
    ``merkle_paths`` for repeated rows and rows without doc_id, which are
    never verified.
    """
    leaves = docs.select("source", "doc_id", leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         leaf_digest("doc_id", "source", "lang", "n_chars", "received_text").alias("received"))
    proof = F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), ""), 256)
    return (merkle_paths(leaves)
            .select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), fold("received").alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
