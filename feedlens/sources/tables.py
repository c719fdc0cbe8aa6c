"""Named tables divided by date, in which a date can be stored again.

Every load writes its rows into a new folder and then points the table's
partitions there.  Readers see a date's old rows or its new ones, never both
and never a half-written load, and what earlier loads stored stays on disk.
The session's catalog keeps the partitions, so tables shared between
applications need a lasting one, such as a Hive metastore.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.session import fresh_run_folder


#: Databases, per application, whose folder proved to be shared.
_shared: set[tuple[str, str]] = set()


def require_shared(spark: SparkSession, database: str) -> None:
    """Fail if files that executors write for tables of ``database`` can't be seen by the driver.

    A small table, dropped at once, shows it the first time; the folder's name
    says nothing, as Spark's default warehouse may well be a shared disk.
    """
    context, location = spark.sparkContext, spark.catalog.getDatabase(database).locationUri
    if re.fullmatch(r"local(\[.*\])?", context.master) or (context.applicationId, location) in _shared:
        return
    table, files = f"`{database}`.shared_{uuid.uuid4().hex[:12]}", context.defaultParallelism
    spark.range(0, files, 1, files).write.format("parquet").saveAsTable(table)
    try:
        seen = len(spark.table(table).inputFiles())
    finally:
        spark.sql(f"DROP TABLE {table}")
    if seen < files:
        raise RuntimeError(f"{location} lies on one machine; set spark.sql.warehouse.dir to storage that the whole cluster shares")
    _shared.add((context.applicationId, location))


def new_load_folder(spark: SparkSession, table: str) -> str:
    """A new folder for one load of ``table``, beside the other tables of its database."""
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    require_shared(spark, database)
    location = spark.catalog.getDatabase(database).locationUri
    return fresh_run_folder(f"{location.rstrip('/')}/{name}", "load")


def point_dates(spark: SparkSession, table: str, schema: T.StructType, column: str,
                folders: Mapping[dt.date, str]) -> None:
    """Let each date of ``table`` hold exactly the rows stored in its folder; creates the table if needed.

    ``schema`` holds the stored columns, without the date ``column`` that divides the table.
    """
    def place(path: str) -> str:
        return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{column}` date) USING parquet "
              f"PARTITIONED BY (`{column}`) {place(f'{home}/{name}')}")
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = [f"PARTITION (`{column}` = DATE'{date}') {place(folder)}"
             for date, folder in folders.items() if f"{column}={date}" not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(added))
    for date, folder in folders.items():
        if f"{column}={date}" in known:
            spark.sql(f"ALTER TABLE {table} PARTITION (`{column}` = DATE'{date}') SET {place(folder)}")
    spark.catalog.refreshTable(table)


def replaced_files(spark: SparkSession, table: str) -> DataFrame:
    """``file_path`` of every Parquet file of earlier loads that no date of ``table`` reads any more."""
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .load(f"{home}/{name}"))
    return (stored.select("_metadata.file_path")
            .join(spark.table(table).select("_metadata.file_path").distinct(), "file_path", "left_anti"))
