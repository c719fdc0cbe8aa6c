"""Common paths through the app: step sequences that many sessions contain, steps between them allowed.

Paths grow one step at a time, and only those that are common enough go on
(PrefixSpan).  What counts for a session is which short sequences it
contains, so its steps are first cut down to those that any of them needs,
minute by minute and then over the session.  At most 363 remain however
long the session is, and sessions with the same remaining steps are mined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.sessions import SESSION_GAP_MINUTES, micros_since_epoch
from feedlens.session import ensure_checkpointing
from feedlens.sources.activity import MESSAGES, dedup_activity

#: Steps by their letter, in their order at equal times.
STEPS = {"a": "view", "b": "like", "c": "message"}
MAX_STEPS = 5


def _needed(letters: Column) -> Column:
    """An array of steps as a string, without those that no sequence of at most ``MAX_STEPS`` needs.

    Reading a sequence means jumping to the next fitting step each time.  A
    step is needed if some reading gets there in few enough jumps: one more
    than the fewest to any step since the last one of its kind.  The state
    holds that number for each kind.
    """
    start = F.struct(*(F.lit(0).alias(x) for x in STEPS), F.lit("").alias("kept"))

    def read(state: Column, letter: Column) -> Column:
        jumps = 1 + F.coalesce(*(F.when(letter == x, state[x]) for x in STEPS))
        return F.struct(*(F.when(letter == x, jumps).otherwise(F.least(state[x], jumps)).alias(x) for x in STEPS),
                        F.when(jumps <= MAX_STEPS, F.concat(state["kept"], letter)).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(letters, start, read, lambda state: state["kept"])


def session_steps(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``steps`` as a string of letters and the number of ``sessions`` they stand for.

    Redelivered rows count once and user 0 is left out.
    """
    letter = F.when(F.col("service") == MESSAGES, "c").when(F.col("action") == "like", "b").otherwise("a")
    minutes = (dedup_activity(activity).where(F.col("user_id") != 0)
               .select("user_id", micros_since_epoch().alias("at"), letter.alias("letter"))
               .groupBy("user_id", F.floor(F.col("at") / 60_000_000).alias("minute"))
               .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("rows"))
               .select("user_id", "minute", "first", "last", _needed(F.col("rows.letter")).alias("steps")))
    user = Window.partitionBy("user_id").orderBy("minute")
    silence = F.col("first") - F.lag("last").over(user)
    numbered = (minutes.withColumn("starts", F.coalesce((silence > gap_minutes * 60_000_000).cast("int"), F.lit(1)))
                .withColumn("session", F.sum("starts").over(user)))
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("minute", "steps")))["steps"], "")
    return (numbered.groupBy("user_id", "session").agg(joined.alias("steps"))
            .groupBy(_needed(F.split("steps", "")).alias("steps")).agg(F.count(F.lit(1)).alias("sessions")))


def common_paths(activity: DataFrame, per_mille: int = 1) -> DataFrame:
    """Paths of two to five steps that at least ``per_mille`` of 1,000 sessions contain, with their share of all sessions."""
    ensure_checkpointing(activity.sparkSession)
    steps = session_steps(activity).checkpoint()
    total = steps.agg(F.sum("sessions")).first()[0] or 0
    # Where in the steps the shortest reading of each path ends.
    read, found = steps.select("steps", "sessions", F.lit("").alias("path"), F.lit(0).alias("at")), []
    for length in range(1, MAX_STEPS + 1):
        grown = F.array(*(F.struct(F.concat("path", F.lit(x)).alias("path"), F.expr(f"locate('{x}', steps, at + 1)").alias("at")) for x in STEPS))
        read = read.select("steps", "sessions", F.inline(grown)).where("at > 0")
        # At most 3^5 paths.
        counts = read.groupBy("path").agg(F.sum("sessions").alias("n")).where(F.col("n") * 1000 >= total * per_mille).collect()
        read = read.where(F.col("path").isin([r.path for r in counts]))
        found += [(" > ".join(STEPS[x] for x in r.path), length, r.n, r.n / total) for r in counts if length > 1]
    return activity.sparkSession.createDataFrame(found, "path string, steps int, sessions bigint, share double")
