"""Small hand-built logs with known results.  All rows are made up for the tests."""

import datetime as dt

from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

T = dt.datetime

# Hand fixture: report date 2024-01-24 (a Wednesday); complete weeks end on 2024-01-21 and
# the retention window is 2024-01-03 to 2024-01-23.
HAND_AS_OF = dt.date(2024, 1, 24)

# user_id, post_id, action, time, gender, age, country, city, os, source
HAND_FEED = [
    (1, 10, "view", T(2024, 1, 2, 10, 0, 0), 0, 19, "A", "X", "iOS", "ads"),
    (1, 10, "view", T(2024, 1, 3, 0, 0, 0), 0, 19, "A", "X", "iOS", "ads"),
    (1, 11, "like", T(2024, 1, 4, 9, 0, 0), 0, 19, "A", "X", "iOS", "ads"),
    (2, 10, "view", T(2024, 1, 3, 12, 0, 0), 1, 20, "A", "Y", "Android", "ads"),
    (2, 11, "view", T(2024, 1, 4, 12, 0, 0), 1, 20, "A", "Y", "iOS", "ads"),
    (2, 11, "like", T(2024, 1, 4, 13, 0, 0), 1, 20, "A", "Y", "iOS", "ads"),
    (0, 12, "view", T(2024, 1, 7, 23, 59, 59), 0, 39, "B", "X", "iOS", "organic"),
    (2, 10, "view", T(2024, 1, 8, 0, 0, 0), 1, 20, "A", "Y", "Android", "organic"),
    (4, 13, "view", T(2024, 1, 22, 8, 0, 0), 1, 25, "B", "Z", "Android", "organic"),
    (5, 14, "view", T(2024, 1, 24, 1, 0, 0), 0, 30, "B", "Z", "iOS", "ads"),
]

# user_id, receiver_id, time, source, gender, age, country, city, os
HAND_MESSAGES = [
    (1, 2, T(2024, 1, 4, 9, 30, 0), "ads", 0, 19, "A", "X", "iOS"),
    (3, 1, T(2024, 1, 21, 18, 0, 0), "organic", 1, 40, "B", "Z", "Android"),
    (3, 1, T(2024, 1, 23, 23, 59, 59), "organic", 1, 40, "B", "Z", "Android"),
]


def frames(spark, feed_rows, message_rows):
    return (spark.createDataFrame(feed_rows, FEED_SCHEMA),
            spark.createDataFrame(message_rows, MESSAGE_SCHEMA))
