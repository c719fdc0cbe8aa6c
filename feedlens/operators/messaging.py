"""The messenger as a graph: who writes to whom.

Per-user counts are built from a two-way edge list (each message seen from
the sender and from the receiver) reduced to one row per (user, other)
pair before any per-user step, so a support account that receives a large
share of all messages is one row per distinct sender after the map side.

The graph algorithms (connected components, rank) iterate joins and
aggregates over vertex tables.  Each round's result is checkpointed to the
cluster's checkpoint folder, which cuts the lineage and lets a lost
executor's work be recomputed from the last round instead of from the logs.
Adaptive execution splits the skewed join partitions the hub accounts
create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of, time_before, week_start
from feedlens.functions.skew import join_groups
from feedlens.functions.topk import sorted_small, top_n, top_n_per_group
from feedlens.session import ensure_checkpointing
from feedlens.sources.activity import MESSAGES
from feedlens.sources.tables import require_shared

# The support account everyone can write to; being in touch with it says nothing about a user.
SUPPORT_ACCOUNT = 5


def _messages() -> Column:
    return F.col("service") == F.lit(MESSAGES)


def messages(activity: DataFrame) -> DataFrame:
    return activity.where(_messages())


def messages_sent_received(activity: DataFrame) -> DataFrame:
    """Per id that sends or receives: messages sent, received, and distinct contacts.

    Contacts are the other ids it sent to or received from, its own id and
    nulls excluded.  Ids that only receive have ``sent`` 0.
    """
    m = messages(activity)
    ends = m.select(F.inline(F.array(
        F.struct(F.col("user_id").alias("id"), F.col("receiver_id").alias("other"),
                 F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("receiver_id").alias("id"), F.col("user_id").alias("other"),
                 F.lit(0).alias("sent"), F.lit(1).alias("received")),
    ))).where(F.col("id").isNotNull())
    pairs = ends.groupBy("id", "other").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    per_user = pairs.groupBy("id").agg(
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("received").cast("bigint").alias("received"),
        F.count_if(F.col("other").isNotNull() & (F.col("other") != F.col("id"))).alias("contacts"))
    return per_user.select(F.col("id").alias("user_id"), "sent", "received", "contacts")


def top_message_receivers(activity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ids receiving the most messages, with their distinct senders; ties by id."""
    m = messages(activity).where(F.col("receiver_id").isNotNull())
    pairs = m.groupBy("receiver_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_receiver = pairs.groupBy("receiver_id").agg(
        F.sum("n").cast("bigint").alias("received"),
        F.count(F.lit(1)).alias("senders"))
    best = top_n(per_receiver, n, [F.desc("received"), F.asc("receiver_id")])
    return best.select("rank", "receiver_id", "received", "senders").transform(sorted_small("rank"))


def weekly_message_flow(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Per complete week: messages, distinct senders, receivers and sender-receiver pairs.

    Distinct (sender, receiver) pairs are counted from both ends, so one pass
    over the log yields all four figures.
    """
    m = (messages(activity).where(time_before(monday_of(as_of)))
         .withColumn("event_week", week_start("event_date")))
    pairs = m.groupBy("event_week", "user_id", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
    ends = (pairs.select("event_week", "n", F.inline(F.array(
        F.struct(F.lit(True).alias("sent"), F.col("user_id").alias("id")),
        F.struct(F.lit(False).alias("sent"), F.col("receiver_id").alias("id")))))
        .groupBy("event_week", "sent", "id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs")))
    received = ~F.col("sent") & F.col("id").isNotNull()
    return (ends.groupBy("event_week").agg(
        F.sum(F.when(F.col("sent"), F.col("n"))).alias("messages"),
        F.count_if("sent").alias("senders"),
        F.count_if(received).alias("receivers"),
        F.sum(F.when(received, F.col("pairs")).otherwise(0)).alias("pairs"))
        .transform(sorted_small("event_week")))


def message_edges(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (every id on either side) and distinct undirected edges between different ids."""
    m = messages(activity).where(F.col("receiver_id").isNotNull())
    vertices = (m.select(F.inline(F.array(F.struct(F.col("user_id").alias("id")),
                                          F.struct(F.col("receiver_id").alias("id")))))
                .distinct())
    edges = (m.where(F.col("user_id") != F.col("receiver_id"))
             .select(F.least("user_id", "receiver_id").alias("a"),
                     F.greatest("user_id", "receiver_id").alias("b"))
             .distinct())
    return vertices, edges


def contact_suggestions(activity: DataFrame, n: int = 10, block: int = 1000,
                        ignored: tuple[int, ...] = (0, SUPPORT_ACCOUNT)) -> DataFrame:
    """The ``n`` people each user shares the most contacts with but has not written with.

    Two users with a common contact meet in a join on that contact.  The
    contacts of a well-connected user are dealt out to blocks of about
    ``block`` rows, each its own join key, so no task has to pair them all.
    Each pair is counted once and reported to both sides.
    """
    _, edges = message_edges(activity.where(
        ~F.col("user_id").isin(*ignored) & ~F.col("receiver_id").isin(*ignored)))
    ensure_checkpointing(activity.sparkSession)
    edges = edges.checkpoint()  # read four times below
    links = edges.select(F.inline(F.array(F.struct(F.col("a").alias("via"), F.col("b").alias("id")),
                                          F.struct(F.col("b").alias("via"), F.col("a").alias("id")))))
    blocks = links.groupBy("via").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    links = links.join(blocks, "via")
    left = links.select("via", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("part"), F.col("id").alias("a"))
    right = links.select("via", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
                         F.col("id").alias("b"))
    shared = (left.join(right, ["via", "part"]).where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_contacts"))
              .join(edges, ["a", "b"], "left_anti"))
    both = shared.select("shared_contacts", F.inline(F.array(
        F.struct(F.col("a").alias("user_id"), F.col("b").alias("suggested_id")),
        F.struct(F.col("b").alias("user_id"), F.col("a").alias("suggested_id")))))
    best = top_n_per_group(both, ["user_id"], n, [F.desc("shared_contacts"), F.asc("suggested_id")], "position")
    return best.select("user_id", "position", "suggested_id", "shared_contacts")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    Each round links every vertex's larger neighbours to its smallest
    neighbour, then does the same with its smaller ones, until each component
    is one star around its smallest id.  The number of rounds grows with the
    logarithm of the longest path.  The centre of a large star is one key with
    most of the rows, so its rows are not gathered by key.
    """
    ensure_checkpointing(vertices.sparkSession)
    links = edges.select(F.col("b").alias("hi"), F.col("a").alias("lo")).checkpoint()
    before = None
    for _ in range(max_rounds):
        state = links.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before, n = state, state[0]
        both = links.select(F.inline(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                                             F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("v").alias("size"))
        large = (join_groups(both.where("v > u"), nearest, "u", 2 * n).where("v <> m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct().checkpoint())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"), F.count("lo").alias("size"))
        links = (join_groups(large, lowest, "hi", n)
                 .select(F.inline(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))))
                 .where("hi <> lo").distinct().checkpoint())
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return vertices.join(links.withColumnRenamed("hi", "id"), "id", "left").select("id", F.coalesce("lo", "id").alias("label"))


def message_components(activity: DataFrame) -> DataFrame:
    """Connected groups of users who message each other, labelled by their smallest user id."""
    vertices, edges = message_edges(activity)
    labels = connected_components(vertices, edges).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (join_groups(labels, sizes, "label", labels.count(), "component_size")
            .select(F.col("id").alias("user_id"), F.col("label").alias("component_id"), "component_size"))


def message_rank(activity: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                 max_rounds: int = 500) -> DataFrame:
    """PageRank over the directed who-messaged-whom graph (self-messages ignored).

    Vertices are the ids on either side of such messages; an edge u -> v
    exists when u sent v at least one message.  The rank of vertices without
    outgoing edges is spread evenly over all vertices.  Power iteration runs
    until the L1 change of a round is below ``tolerance``.

    The links are stored as a table divided by sender, the key of every
    round's join, so that no round shuffles them; it is dropped at the end.
    """
    spark = activity.sparkSession
    ensure_checkpointing(spark)
    m = messages(activity).where(F.col("receiver_id").isNotNull()
                                 & (F.col("user_id") != F.col("receiver_id")))
    links = m.select(F.col("user_id").alias("src"), F.col("receiver_id").alias("dst")).distinct()
    table = f"message_links_{uuid.uuid4().hex[:12]}"
    store_by_sender(links, table)
    try:
        return _power_iteration(spark.table(table), damping, tolerance, max_rounds)
    finally:
        spark.sql(f"DROP TABLE {table}")


def store_by_sender(links: DataFrame, table: str) -> None:
    """Store ``links`` in a new table with one bucket of senders per shuffle partition."""
    spark = links.sparkSession
    require_shared(spark, spark.catalog.currentDatabase())
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links.repartition(buckets, "src").write.bucketBy(buckets, "src").sortBy("src").saveAsTable(table)


def incoming_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every id receives when each sender passes its rank on in equal shares."""
    share = ranks.where(F.col("outdeg") > 0).select(F.col("id").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share"))
    return links.join(share, "src").groupBy("dst").agg(F.sum("share").alias("incoming"))


def _power_iteration(links: DataFrame, damping: float, tolerance: float, max_rounds: int) -> DataFrame:
    vertices = (links.select(F.inline(F.array(F.struct(F.col("src").alias("id")),
                                              F.struct(F.col("dst").alias("id")))))
                .distinct())
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    vertices = (vertices.join(outdeg, vertices.id == outdeg.src, "left")
                .select("id", F.coalesce("outdeg", F.lit(0)).alias("outdeg"))
                .checkpoint())
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank")).withColumnRenamed("id", "user_id")
    base = (1.0 - damping) / n
    ranks = vertices.select("id", "outdeg", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))),
                                    F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        incoming = incoming_ranks(links, ranks)
        updated = (ranks.join(incoming, ranks.id == incoming.dst, "left")
                   .select("id", "outdeg",
                           (F.lit(base) + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0))
                                                            + F.lit(dangling / n))).alias("rank"),
                           F.col("rank").alias("previous"))
                   .checkpoint())
        # One pass over the stored round gives its change and the next round's dangling mass.
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0))).first()
        ranks = updated.select("id", "outdeg", "rank")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"message rank did not converge in {max_rounds} rounds")
    return ranks.select(F.col("id").alias("user_id"), "rank")


_SPAN = "user_id IS NOT NULL AND time IS NOT NULL"

MESSAGES_SENT_RECEIVED_SQL = f"""
WITH m AS (SELECT user_id, receiver_id FROM message_actions WHERE {_SPAN}),
ids AS (SELECT user_id AS id FROM m UNION SELECT receiver_id FROM m WHERE receiver_id IS NOT NULL),
s AS (SELECT user_id AS id, count(*) AS n FROM m GROUP BY user_id),
r AS (SELECT receiver_id AS id, count(*) AS n FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id),
c AS (
    SELECT id, count(DISTINCT other) AS n FROM (
        SELECT user_id AS id, receiver_id AS other FROM m
        UNION ALL SELECT receiver_id, user_id FROM m WHERE receiver_id IS NOT NULL
    ) WHERE other IS NOT NULL AND other <> id GROUP BY id
)
SELECT ids.id AS user_id, CAST(coalesce(s.n, 0) AS BIGINT) AS sent, CAST(coalesce(r.n, 0) AS BIGINT) AS received,
       CAST(coalesce(c.n, 0) AS BIGINT) AS contacts
FROM ids LEFT JOIN s USING (id) LEFT JOIN r USING (id) LEFT JOIN c USING (id)
"""

TOP_MESSAGE_RECEIVERS_SQL = f"""
WITH r AS (
    SELECT receiver_id, CAST(count(*) AS BIGINT) AS received, CAST(count(DISTINCT user_id) AS BIGINT) AS senders
    FROM message_actions WHERE {_SPAN} AND receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT CAST(row_number() OVER (ORDER BY received DESC, receiver_id) AS INTEGER) AS rank, receiver_id, received, senders
FROM r ORDER BY received DESC, receiver_id LIMIT 10
"""

WEEKLY_MESSAGE_FLOW_SQL = f"""
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers,
       CAST(count(DISTINCT (user_id, receiver_id)) FILTER (WHERE receiver_id IS NOT NULL) AS BIGINT) AS pairs
FROM message_actions
WHERE {_SPAN} AND CAST(time AS DATE) < date_trunc('week', DATE '{{as_of}}')
GROUP BY event_week ORDER BY event_week
"""
