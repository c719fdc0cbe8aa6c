"""feedlens: product analytics for an app with a news feed and a messenger.

The library reads two raw event logs (feed views and likes, messages sent),
stacks them into one activity table and derives the daily report from it:
audience size and overlap, demographics, acquisition, cohort retention and
activity, plus a set of deeper analyses of the same logs.  Every metric is a
function from DataFrames to a lazy DataFrame built from standard Spark
operations, so Catalyst plans it and the cluster runs it.

Packages:

* ``feedlens.sources``   -- schemas, validated loading, rejects and duplicates
* ``feedlens.functions`` -- column expressions: dates, profile bands, labels, top-k
* ``feedlens.operators`` -- the metrics, one module per theme
* ``feedlens.plans``     -- batch jobs: the dated daily report, backfill, run status
* ``feedlens.streaming`` -- incremental versions of the metrics on arriving logs
* ``feedlens.models``    -- MLlib models trained on features derived from the logs
"""

__version__ = "0.1.0"
