"""Event-time parsing and window labels do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurelane.functions.time import ceil_time, floor_time, parse_instant, window_label

TEXTS = ["2024-05-06T10:00:00Z", "2024-11-03T05:30:00.5Z", "1970-01-01T00:00:00Z", "2024-03-10T07:15:59Z"]
LABELS = ["2024-05-06T10:59:59Z", "2024-11-03T05:59:59Z", "1970-01-01T00:59:59Z", "2024-03-10T07:59:59Z"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_and_instants_are_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        t = parse_instant(F.col("t"))
        rows = df.select(F.unix_micros(t).alias("u"), window_label(F.window(t, "1 hour").end).alias("label"),
                         F.unix_micros(floor_time(t, 300)).alias("lo"),
                         F.unix_micros(ceil_time(t, 300)).alias("hi")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.label for r in rows] == LABELS
    assert rows[0].u == 1714989600000000 and rows[1].u % 1_000_000 == 500000
    assert rows[3].lo == 1710054900000000 and rows[3].hi == 1710055200000000
