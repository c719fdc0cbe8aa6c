"""Schemas of a log stored in many files, all of them made up for the test."""

import datetime as dt
import time
import uuid

import pytest

from feedlens.sources import logs
from feedlens.sources.logs import MESSAGE_SCHEMA, SchemaMismatch, read_messages

ROW = (1, 2, dt.datetime(2025, 3, 3), "ads", None, 20, "A", "B", "iOS")


@pytest.fixture
def folder(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    good(spark, path, 12)
    return path


def good(spark, path, files):
    rows = spark.createDataFrame([ROW] * files, MESSAGE_SCHEMA)
    rows.repartition(files).write.mode("append").parquet(f"{path}/message_actions.parquet")


@pytest.mark.parametrize("column", MESSAGE_SCHEMA.fieldNames())
def test_one_file_without_a_column_fails(spark, folder, column):
    assert read_messages(spark, folder).count() == 12
    bad = spark.createDataFrame([ROW], MESSAGE_SCHEMA).drop(column)
    bad.coalesce(1).write.mode("append").parquet(f"{folder}/message_actions.parquet")
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match=f"missing column {column}"):
            read_messages(spark, folder)


def test_one_file_with_another_type_fails(spark, folder):
    assert read_messages(spark, folder).count() == 12
    bad = spark.createDataFrame([ROW], MESSAGE_SCHEMA).withColumn("age", logs.F.col("age").cast("long"))
    bad.coalesce(1).write.mode("append").parquet(f"{folder}/message_actions.parquet")
    with pytest.raises(Exception, match="(?i)age|merge"):
        read_messages(spark, folder)


def test_only_changed_files_are_inspected(spark, folder, monkeypatch):
    read_messages(spark, folder)
    inspected, conform = [], logs.conform
    monkeypatch.setattr(logs, "conform", lambda df, *rest: inspected.append(len(df.inputFiles())) or conform(df, *rest))
    read_messages(spark, folder)
    assert inspected == []
    time.sleep(1.1)
    good(spark, folder, 1)
    assert read_messages(spark, folder).count() == 13 and inspected == [1]


def test_values_that_stand_for_absence_may_occur(spark, folder):
    row = (-2**63, 2, dt.datetime(1, 1, 1), "\x01absent", -2**31, 20, "A", "B", "iOS")
    spark.createDataFrame([row], MESSAGE_SCHEMA).write.mode("append").parquet(f"{folder}/message_actions.parquet")
    assert read_messages(spark, folder).count() == 13
