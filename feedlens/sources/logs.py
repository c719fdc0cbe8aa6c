"""The raw event logs, sign-ups, posts and the scheduler's run log: schemas and validated reads.

Both logs carry the acting user's profile on every row; the users table holds
only sign-ups.  The schemas are fixed: a read fails when a column is missing or has
another type, instead of silently producing nulls downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

REPORT_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
REPORT_RUNS_TABLE = "report_runs"
USERS_TABLE = "users"
POSTS_TABLE = "posts"


class SchemaMismatch(ValueError):
    """A log lacks a required column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly its columns, in order.

    Every difference in type is an error, a zoned timestamp included, as its
    dates would depend on the session.  Extra columns are ignored.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    columns = []
    for field in schema.fields:
        found = actual.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found == field.dataType:
            columns.append(F.col(field.name))
        else:
            problems.append(
                f"column {field.name} is {found.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*columns)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


#: What a column holds, per type, where its file lacks it. Statistics let the search skip files that have the column.
_ABSENT = {
    T.LongType(): "-9223372036854775808L",
    T.IntegerType(): "-2147483648",
    T.StringType(): "'\u0001absent'",
    T.DateType(): "DATE'0001-01-01'",
    T.TimestampNTZType(): "TIMESTAMP_NTZ'0001-01-01 00:00:00'",
}

#: Per stored table, what was found in order: size and time of its file, or the time of its latest file and a hash over all.
_checked: dict[str, tuple[int, int]] = {}


def _files_without_column(reader: DataFrameReader, path: str, schema: T.StructType) -> DataFrame:
    """Files in which some column of ``schema`` is absent (or holds the value that stands for absence)."""
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {
        key: _ABSENT[f.dataType] for key in ("CURRENT_DEFAULT", "EXISTS_DEFAULT")}) for f in schema.fields])
    absent = " OR ".join(f"`{f.name}` = {_ABSENT[f.dataType]}" for f in schema.fields)
    return reader.schema(marked).parquet(path).where(absent).select("_metadata.file_path").distinct()


def single_file(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Size and time of change if ``path`` is one file, None if it is a folder, asked of the file system the session uses."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    return None if status.isDirectory() else (status.getLen(), status.getModificationTime())


def check_files(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Fail unless every file at ``path`` stores all columns of ``schema`` with their types.

    Files that passed are remembered by name, size and time of change for as
    long as the process lives; later calls inspect only files changed since.
    A folder's files are listed and inspected in distributed jobs.
    """
    file, key = single_file(spark, path), f"{path} {schema.simpleString()}"
    if file is not None:
        if _checked.get(key) != file:
            conform(spark.read.parquet(path), schema, table)
            _checked[key] = file
        return
    changed = F.unix_seconds("modificationTime")
    until, known = _checked.get(key, (0, None))
    stamp = F.xxhash64("path", "modificationTime", "length")
    latest, before, everything = (
        spark.read.format("binaryFile").load(path)
        .agg(F.max(changed), F.bit_xor(F.when(changed <= until, stamp)), F.bit_xor(stamp)).first())
    if known is not None and everything == known:
        return

    def reader() -> DataFrameReader:
        if known is None or before != known:
            return spark.read
        since = dt.datetime.fromtimestamp(until, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.999999")
        return spark.read.option("modifiedAfter", since).option("timeZone", "UTC")

    conform(reader().option("mergeSchema", "true").parquet(path), schema, table)
    for row in _files_without_column(reader(), path, schema).toLocalIterator():
        conform(spark.read.parquet(row.file_path), schema, f"{table}, {row.file_path}")
    _checked[key] = (latest or 0, everything)


def read_log(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """Read one stored table with its fixed schema, failing if any of its files lacks or retypes a column."""
    path = table_path(data_dir, table)
    check_files(spark, path, schema, table)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed log, one row per view or like, validated against FEED_SCHEMA."""
    return read_log(spark, data_dir, FEED_TABLE, FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw messenger log, one row per message sent, validated against MESSAGE_SCHEMA."""
    return read_log(spark, data_dir, MESSAGE_TABLE, MESSAGE_SCHEMA)


def read_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's attempts of the daily report."""
    return read_log(spark, data_dir, REPORT_RUNS_TABLE, REPORT_RUNS_SCHEMA)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups: one row per registered user."""
    return read_log(spark, data_dir, USERS_TABLE, USERS_SCHEMA)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published posts with their author and time of publication."""
    return read_log(spark, data_dir, POSTS_TABLE, POSTS_SCHEMA)
