"""Histories and message tables kept as written tables equal those computed at once."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual
from veloledger.plans import directory, history, ingest, quality, upserts


def test_snapshots_merged_one_by_one_equal_the_full_history(spark, odd):
    info = ingest.ingest_station_information(spark, odd).checkpoint()
    times = sorted(r[0] for r in info.select(F.unix_micros("_extracted_at")).distinct().collect())
    merged = None
    for at in [*times, times[-1], times[0]]:  # the last and the first one a second time
        snapshot = info.where(F.unix_micros("_extracted_at") == at)
        merged = directory.merge_information_history(merged, snapshot).checkpoint()
    assertDataFrameEqual(merged, directory.information_history(info))
    assertDataFrameEqual(upserts.station_information_history_table(spark, odd), directory.information_history(info))


def test_written_status_history_and_messages_equal_the_computed_ones(spark, odd):
    assertDataFrameEqual(upserts.station_status_history_table(spark, odd), history.station_status_history(spark, odd))
    assertDataFrameEqual(quality.message_table(spark, odd), quality.dedupe_landed_messages(spark, odd))


def test_names_that_differ_in_case_meet(spark):
    names = spark.createDataFrame([("\u0390",), ("\u0390".upper(),), (None,)], "name string")
    keys = [r[0] for r in names.select(directory.normalized_name(F.col("name"))).collect()]
    assert keys[0] == keys[1] is not None and keys[2] is None
