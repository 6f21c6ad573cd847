"""Landed files read back exactly, and streaming ingest resumes without loss or repeats."""

import os
import tempfile

from pyspark.sql import functions as F

from quotaflow.sources import feeds
from quotaflow.sources.landing import read_landed_files
from quotaflow.sources.tables import read_feed, read_table
from quotaflow.streaming import ingest


def land(spark, folder, feed, landing, names=None):
    """Write the feed's files as CSV files with their landing time as modification time."""
    lines = read_feed(spark, folder, feed)
    if names is not None:
        lines = lines.where(F.col("file_name").isin(names))
    files = (lines.groupBy("file_name").agg(
        F.max("received_at").alias("t"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")).collect())
    for f in files:
        path = os.path.join(landing, f.file_name)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(x.line + "\n" for x in f.lines))
        os.utime(path, (f.t.timestamp(), f.t.timestamp()))
    return sorted(f.file_name for f in files)


def test_landed_files_round_trip(spark, folders):
    landing = tempfile.mkdtemp(prefix="quotaflow-landing-")
    for feed in ("plan_feed", "customer_feed"):
        land(spark, folders["odd"], feed, landing)
    large = read_landed_files(spark, landing, whole_file_bytes=400)
    back = read_landed_files(spark, landing)
    assert back.exceptAll(large).isEmpty() and large.exceptAll(back).isEmpty()
    back = back.select("file_name", "line_no", "line")
    original = (read_feed(spark, folders["odd"], "plan_feed")
                .unionByName(read_feed(spark, folders["odd"], "customer_feed"))
                .select("file_name", "line_no", "line"))
    assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()


def test_large_files_are_read_in_parts(spark):
    landing = tempfile.mkdtemp(prefix="quotaflow-landing-")
    lines = [f"line {i}" + "\r" * (i % 2) for i in range(20_000)]
    with open(os.path.join(landing, "big.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        rows = read_landed_files(spark, landing, whole_file_bytes=1000).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in rows] == lines and [r.line_no for r in rows] == list(range(1, len(lines) + 1))


def test_usage_stream_resumes_without_loss_or_repeats(spark, folders):
    folder = folders["small"]
    landing = tempfile.mkdtemp(prefix="quotaflow-landing-")
    out = tempfile.mkdtemp(prefix="quotaflow-stream-")
    names = sorted(r.file_name for r in read_feed(spark, folder, "usage_feed")
                   .select("file_name").distinct().collect())
    land(spark, folder, "usage_feed", landing, names[: len(names) // 2])
    args = (ingest.landed_lines(spark, landing, files_per_trigger=3),
            f"{out}/usage", f"{out}/rejects", f"{out}/ckpt")
    ingest.run_until_done(ingest.stream_usage_ingest(*args))
    land(spark, folder, "usage_feed", landing, names[len(names) // 2:])
    ingest.run_until_done(ingest.stream_usage_ingest(*args))
    ingest.run_until_done(ingest.stream_usage_ingest(*args))
    batch = feeds.parse_usage_lines(read_feed(spark, folder, "usage_feed"))
    got = spark.read.parquet(f"{out}/usage")
    want = feeds.accepted(batch, feeds.USAGE_COLUMNS)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.exceptAll(feeds.rejects(batch)).isEmpty()
    assert rejects.count() == feeds.rejects(batch).count()


def test_status_counts_and_alerts_match_batch(spark, folders):
    folder = folders["small"]
    landing = tempfile.mkdtemp(prefix="quotaflow-landing-")
    out = tempfile.mkdtemp(prefix="quotaflow-stream-")
    names = land(spark, folder, "usage_feed", landing)
    assert names
    lines = ingest.landed_lines(spark, landing)
    ingest.run_until_done(ingest.stream_payment_status_counts(
        lines, f"{out}/counts", f"{out}/ckpt-counts"))
    ingest.run_until_done(ingest.stream_payment_status_counts(
        lines, f"{out}/counts", f"{out}/ckpt-counts"))
    accepted = feeds.accepted(feeds.parse_usage_lines(read_feed(spark, folder, "usage_feed")),
                              feeds.USAGE_COLUMNS)
    want = {r.payment_status: r["count"] for r in accepted.groupBy("payment_status").count()
            .collect()}
    got = {r.payment_status: r.record_count
           for r in ingest.status_counts(spark, f"{out}/counts").collect()}
    assert got == want
    subs = read_table(spark, folder, "subscribers")
    plans = read_table(spark, folder, "plans")
    ingest.run_until_done(ingest.stream_high_usage_alerts(
        lines, subs, plans, f"{out}/alerts", f"{out}/ckpt-alerts"))
    alerts = spark.read.parquet(f"{out}/alerts")
    joined = accepted.join(subs, "customer_id").join(plans, "tariff_id")
    expected = joined.where("data_limit > 0 AND data_usage * 100 >= data_limit * 75").count()
    assert alerts.count() == expected


def test_files_with_old_times_are_read(spark):
    landing = tempfile.mkdtemp(prefix="quotaflow-landing-")
    out = tempfile.mkdtemp(prefix="quotaflow-stream-")
    args = (ingest.landed_lines(spark, landing), f"{out}/usage", f"{out}/rejects", f"{out}/ckpt")
    for name, seconds in (("b.csv", 1_700_000_000), ("a.csv", 0)):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("header\n1,2,3,4,5,PAID\n")
        os.utime(path, (seconds, seconds))
        ingest.run_until_done(ingest.stream_usage_ingest(*args))
    assert sorted(r.file_name for r in spark.read.parquet(f"{out}/usage").collect()) == [
        "a.csv", "b.csv"]
