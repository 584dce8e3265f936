"""Landing that stops partway and goes on: no record lost, none stored twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postwave import jobs
from postwave.plans.landing import land_missing, landing_report, stored_records


def positions(df):
    return sorted(map(tuple, df.collect()))


def test_landing_goes_on_after_lost_files_and_a_stop(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/topic_records.parquet")
    target, load = str(tmp_path / "lake"), jobs.load_time_literal()
    third = sorted(r[0] for r in records.select("timestamp").collect())[records.count() // 3]
    land_missing(spark, records, load, target, until=F.lit(third))
    some = stored_records(spark, target).count()
    assert 0 < some < records.count()
    # The run above ended early; now it also loses a file that it had not finished.
    written = [os.path.join(at, f) for at, _, files in os.walk(target) for f in files
               if f.endswith(".parquet")]
    os.remove(written[0])
    land_missing(spark, records, load, target)
    held = stored_records(spark, target)
    assert positions(held.select("source_topic", "source_partition", "source_offset")) == positions(
        records.select("topic", "partition", "offset"))
    files = sum(len(f) for _, _, f in os.walk(target))
    land_missing(spark, records, load, target)
    assert stored_records(spark, target).count() == records.count()
    report = landing_report(records, held).collect()
    assert all(r.records == r.landed + r.quarantined for r in report)
    assert files >= len(report)
