"""Reading the corpus tables and drawing bounded training samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpointing


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder_of_id(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed way to set rows aside."""
    return F.crc32(F.col(column).cast("string")) % divisor


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of every label (all rows of rarer labels), chosen by a hash of ``key``.

    Returns the sample and the number of rows behind each label.  The choice
    depends on nothing but the key, so a task that runs again picks the same rows.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < per_class / size))
    return rows.where(chosen), sizes


def stored_bytes(rows: DataFrame) -> int:
    """What ``rows`` take in memory: eight bytes a field, and the contents of texts and of arrays of numbers."""
    sizes = [F.lit(16 + 8 * len(rows.columns))]
    for name, kind in rows.dtypes:
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(name), F.lit(0)))
        elif kind.startswith("array"):
            sizes.append(F.coalesce(16 + 8 * F.size(name), F.lit(0)))
    return rows.agg(F.sum(sum(sizes[1:], sizes[0]).cast("long"))).first()[0] or 0


def broadcast_if_small(rows: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 128 << 20) -> DataFrame:
    """``rows``, stored and measured; marked for a broadcast join only if they are within both bounds."""
    ensure_checkpointing(rows.sparkSession)
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows and stored_bytes(stored) <= max_bytes else stored
