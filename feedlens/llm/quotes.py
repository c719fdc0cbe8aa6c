"""Conversations without quotations, each message placed under the one it answers.

Replies often repeat earlier messages behind ``>`` marks, nested by level.
The quoted lines, sentences and word runs are normalised, hashed and joined to
the messages that first said them in the same conversation.  That tells what a message answers,
and the quotes themselves can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpointing

#: Turns that are looked at together when a message's thread is sought.
BLOCK = 1_024
#: The cut before the first turn.
ROOT = -(1 << 62)
#: Words in line that tell where a quote comes from. A shorter quote is sought as a whole.
RUN = 5


def quoted_lines(text: Column) -> Column:
    """The text's lines: ``raw``, quotation ``level`` (0: the author's own) and ``words`` without marks."""
    marks = r"^\s*(?:>\s?)+"
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        line.alias("raw"), F.length(F.regexp_replace(F.regexp_extract(line, marks, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, marks, "").alias("words")))


#: The quoted lines before each own line, and those after the last one.
_PARTS = """transform(
    array(concat(array(-1), filter(transform(lines, (l, i) -> if(l.level = 0, i, null)), i -> i IS NOT NULL), array(size(lines)))),
    ends -> transform(sequence(1, size(ends) - 1), k -> slice(lines, ends[k - 1] + 2, ends[k] - ends[k - 1] - 1)))[0]"""
#: The text without the lines that are ``gone``. A quoted line without words goes with any other of its part.
_REST = """trim(BOTH '\n' FROM array_join(flatten(transform(parts, (part, k) -> concat(
    transform(filter(part, l -> NOT coalesce(exists(gone, g -> g.part = k AND (g.level = l.level OR trim(l.words) = '')), false)), l -> l.raw),
    if(k < size(own), array(own[k].raw), array())))), '\n'))"""


def _normal(text: str) -> str:
    return rf"trim(regexp_replace(lower({text}), r'[^\p{{L}}\p{{N}}]+', ' '))"


def _words(level: str) -> str:
    return f"array_remove(split({_normal(_joined(level))}, ' '), '')"


def _joined(level: str) -> str:
    return f"array_join(transform(filter(lines, l -> l.level = {level}), l -> l.words), '\n')"


def _passages(level: str, lengths: str) -> Column:
    """Hashes of what the lines of one level say: each line, each sentence, all of it, and word runs of ``lengths``.

    Sentences and runs go across line breaks, so that neither new line breaks
    nor left-out parts do harm.  Each sort is hashed apart: a short answer that
    is a line of its own is not taken for the same words inside another text.
    """
    return F.expr(rf"""
        array_distinct(flatten(array(
          transform(filter(transform(array_append(split({_joined(level)}, '\n'), {_joined(level)}), w -> {_normal('w')}),
                           w -> w <> ''), w -> xxhash64('line', w)),
          transform(filter(transform(split({_joined(level)}, r'[.!?…]+\s+|[。！？]|\n\s*\n'), w -> {_normal('w')}),
                           w -> w <> ''), w -> xxhash64('sentence', w)),
          flatten(transform(array({_words(level)}), words -> flatten(transform({lengths}, n ->
            if(size(words) < n, array(), transform(sequence(1, size(words) - n + 1), i -> xxhash64('run', slice(words, i, n)))))))))))""")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, with what it answers and its place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``turn``, ``role``, the ``text`` without the quotes that were
    linked, ``reply_to`` and ``place``.  ``reply_to`` is the latest earlier turn that
    first said a passage of the outermost level that can be linked; without
    one it is null, and the message goes on where the conversation was.
    ``place`` counts the turns that come before in reply order: an answer to
    an earlier message comes right below it, with all that follows it.

    Lines with ``>`` that quote nothing said before stay as they are.  A null
    text is empty.  Rows without conv_id or turn keep their text and
    have no links and a null place.  Rows that repeat a turn share its links.
    Other columns are ignored.
    """
    ensure_checkpointing(messages.sparkSession)
    rows = messages.select("conv_id", "turn", "role", quoted_lines(F.col("text")).alias("lines")).withColumn("parts", F.expr(_PARTS))
    known = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    levels = F.expr("array_except(array_distinct(transform(lines, l -> l.level)), array(0))")
    quotes = (known.select("conv_id", "turn", F.posexplode("parts").alias("part", "lines"))
              .select("conv_id", "turn", "part", "lines", F.explode(levels).alias("level"))
              .withColumn("run", F.expr(f"greatest(1, least({RUN}, size({_words('level')})))")))
    quoted = quotes.select("conv_id", "turn", "part", "level", F.explode(_passages("level", "array(run)")).alias("passage"))
    # Only conversations with quotes are searched, for runs as long as those of their quotes.
    sought = quotes.groupBy("conv_id").agg(F.collect_set("run").alias("runs"))
    first_said = (known.join(sought, "conv_id").select("conv_id", "turn", F.explode(_passages("0", "runs")).alias("passage"))
                  .groupBy("conv_id", "passage").agg(F.min("turn").alias("said")))
    replies = (quoted.join(first_said, ["conv_id", "passage"]).where("said < turn")
               .groupBy("conv_id", "turn").agg(F.min(F.struct("level", (-F.col("said")).alias("back"))).alias("best"),
                                               F.collect_set(F.struct("part", "level")).alias("gone"))
               .select("conv_id", "turn", (-F.col("best.back")).alias("reply_to"), "gone").checkpoint())

    # A message that answers anything but the turn before it starts a branch; others stay on the branch they follow.
    places = _places(known.select("conv_id", "turn").distinct(), replies.where("reply_to <> turn - 1").drop("gone"))
    placed = places.join(replies, ["conv_id", "turn"], "left")
    return (rows.select("conv_id", "turn", "role", "parts", F.expr("filter(lines, l -> l.level = 0)").alias("own"))
            .join(placed, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", F.expr(_REST).alias("text"), "reply_to", "place"))


def _in_order(rows: DataFrame, keys: list[str], order: str, /, *following: str, **before: tuple) -> DataFrame:
    """``rows`` with ``next``, the next row of the same keys by ``order``, and sums or maxima over the rows before.

    ``next`` holds ``order`` and the columns ``following``; ``before`` names each
    new column with ``F.sum`` or ``F.max`` and what goes into it.  Long
    sequences are cut into blocks, each of which takes over what the blocks
    before it add up to.
    """
    rows = rows.withColumn("block", F.floor(F.col(order) / BLOCK))
    # One key for all columns, so that the blocks of one conversation are dealt to many tasks.
    within, blocks = Window.partitionBy(F.struct(*keys, "block")).orderBy(order), Window.partitionBy(*keys).orderBy("block")
    earlier = (Window.unboundedPreceding, -1)
    row = F.struct(order, *following)
    carried = (rows.groupBy(*keys, "block").agg(F.min(row).alias("head"), *(f(c).alias(n) for n, (f, c) in before.items()))
               .select(*keys, "block", F.lead("head").over(blocks).alias("_next"),
                       *(f(n).over(blocks.rowsBetween(*earlier)).alias(f"_{n}") for n, (f, _) in before.items())))
    both = lambda f, n: (F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0)) if f is F.sum else F.greatest(n, f"_{n}")).alias(n)
    return (rows.select("*", F.lead(row).over(within).alias("next"),
                        *(f(c).over(within.rowsBetween(*earlier)).alias(n) for n, (f, c) in before.items()))
            .join(carried, [*keys, "block"])
            .select(*(c for c in rows.columns if c != "block"), F.coalesce("next", "_next").alias("next"),
                    *(both(f, n) for n, (f, _) in before.items())))


def _places(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Each turn's ``place``: how many turns of its conversation come before it in reply order.

    The turns are cut where a branch starts (cut 2 * turn) and after each turn
    on which branches hang (cut 2 * turn + 1).  The pieces between the cuts
    keep their inner order, and each knows the piece that follows it in reply
    order.  Their lengths are added up along these links; each round doubles
    the distance that is covered.
    """
    hanging = branches.groupBy("conv_id", F.col("reply_to").alias("turn")).agg(F.min("turn").alias("first"))
    turns = (turns.join(branches.select("conv_id", "turn", (2 * F.col("turn").cast("long")).alias("start")), ["conv_id", "turn"], "left")
             .join(hanging, ["conv_id", "turn"], "left"))
    turns = _in_order(turns, ["conv_id"], "turn", at=(F.sum, F.lit(1)), cut=(F.max, F.expr(
        "if(first IS NOT NULL, 2 * cast(turn as long) + 1, start)")))
    turns = turns.withColumn("cut", F.coalesce("start", "cut", F.lit(ROOT))).checkpoint()

    # The last turn ends with a cut too, so that every piece has a next cut.
    cuts = turns.select("conv_id", F.expr(f"""inline(filter(array(
        if(at = 0, named_struct('cut', {ROOT}, 'at', at, 'into', cast(null as long)), null),
        if(start IS NOT NULL, named_struct('cut', start, 'at', at, 'into', cast(null as long)), null),
        if(first IS NOT NULL OR next IS NULL,
           named_struct('cut', 2 * cast(turn as long) + 1, 'at', at + 1, 'into', 2 * cast(first as long)), null)), c -> c IS NOT NULL))"""))
    pieces = (_in_order(cuts, ["conv_id"], "cut", "at", "into", branch=(F.max, F.expr("if(cut % 2 = 0, cut, null)")))
              .where("next IS NOT NULL")
              .selectExpr("conv_id", "cut", "at", "next.at - at AS length", "next.into AS to", "if(cut % 2 = 0, cut, branch) AS branch"))
    # After a branch comes the next one on the same turn, or else what follows that turn.
    exits = _in_order(branches, ["conv_id", "reply_to"], "turn").selectExpr(
        "conv_id", "2 * cast(turn as long) AS branch", "coalesce(2 * cast(next.turn as long), 2 * cast(reply_to as long) + 1) AS exit")
    ends = pieces.where("to IS NULL").join(exits, ["conv_id", "branch"], "left").withColumn("to", F.col("exit"))
    pieces = pieces.where("to IS NOT NULL").unionByName(ends.drop("exit")).checkpoint()

    links = pieces.where("to IS NOT NULL").selectExpr("conv_id", "to AS cut", "cut AS back", "length AS before")
    ranked = (pieces.select("conv_id", "cut", "at").join(links, ["conv_id", "cut"], "left")
              .fillna(0, ["before"]).checkpoint())
    while not ranked.where("back IS NOT NULL").isEmpty():
        further = ranked.selectExpr("conv_id", "cut AS back", "back AS further", "before AS more")
        ranked = ranked.where("back IS NULL").unionByName(
            ranked.where("back IS NOT NULL").join(further, ["conv_id", "back"])
            .selectExpr("conv_id", "cut", "at", "further AS back", "before + more AS before")).checkpoint()
    return (turns.join(ranked.selectExpr("conv_id", "cut", "before - at AS moved"), ["conv_id", "cut"])
            .selectExpr("conv_id", "turn", "at + moved AS place"))
