"""Jobs that store tables, on executors of their own and with Spark's default warehouse, whose folder both sides see."""

import datetime as dt
import json
import os
import subprocess
import sys
import uuid

import pyspark
import pytest

from feedlens.sources.logs import REPORT_RUNS_SCHEMA, USERS_SCHEMA
from fixtures import HAND_FEED, HAND_MESSAGES, frames

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
#: What each call returns on the hand-made logs, in rows.
CALLS = {
    "jobs.store_activity_job(spark, data)": 10,
    "jobs.audience_by_period_job(spark, data)": 3,
    "report.daily_report_job(spark, data)": 12,
    "jobs.erase_deleted_accounts_job(spark, data)": 10,
    "messaging.message_rank(jobs.load_activity(spark, data), tolerance=0.1)": 3,
    "report.backfill(spark, data, first='2025-03-04', last='2025-03-05')": 12,
    "report.write_tables(spark, jobs.load_activity(spark, data), '2025-03-05', 'default', ['weekly_actions'])": 1,
    "report.report_roundtrip_job(spark, data)": 4,
}
SCRIPT = """
import json, sys
from pyspark.sql import SparkSession
from feedlens.operators import messaging
from feedlens.plans import jobs, report
spark = (SparkSession.builder.master("local-cluster[2,1,1024]").config("spark.ui.enabled", "false")
         .config("spark.driver.host", "127.0.0.1").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).config("feedlens.report.asOf", "2025-03-05").getOrCreate())
data, found = sys.argv[1], {}
for call in sys.argv[3:]:
    try:
        result = eval(call)
        found[call] = len(result) if isinstance(result, dict) else result.count()
    except Exception as error:
        found[call] = str(error)
print("FOUND", json.dumps(found))
"""


@pytest.fixture(scope="module")
def on_cluster(spark, scratch):
    home = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(f"{home}/spark/work")
    installed = os.path.dirname(pyspark.__file__)
    for name in set(os.listdir(installed)) - {"work"}:
        os.symlink(f"{installed}/{name}", f"{home}/spark/{name}")
    feed, messages = frames(spark, HAND_FEED, HAND_MESSAGES)
    start = dt.datetime(2025, 3, 4, 6)
    tables = {"feed_actions": feed, "message_actions": messages,
              "users": spark.createDataFrame([(1, start, "ads")], USERS_SCHEMA),
              "report_runs": spark.createDataFrame([(1, start.date(), 1, "success", start, start)], REPORT_RUNS_SCHEMA)}
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{home}/data/{name}.parquet")
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_", "SPARK_"))} | {
        "SPARK_HOME": f"{home}/spark", "SPARK_SCALA_VERSION": "2.13", "SPARK_LOCAL_IP": "127.0.0.1", "PYTHONPATH": ROOT,
        "PYSPARK_PYTHON": sys.executable}
    run = subprocess.run([sys.executable, "-c", SCRIPT, f"{home}/data", f"{home}/checkpoints", *CALLS],
                         env=environment, cwd=home, capture_output=True, text=True, timeout=600)
    return json.loads(run.stdout.rpartition("FOUND ")[2])


@pytest.mark.parametrize("call", CALLS)
def test_stores_tables_on_a_cluster(on_cluster, call):
    assert on_cluster[call] == CALLS[call]
