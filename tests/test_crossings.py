"""Alerts on used-up allowances against a plain loop, over restarts and repeated micro-batches."""

import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.sources import feeds
from quotaflow.sources.tables import read_feed, read_table
from quotaflow.streaming import crossings, ingest


def plain_crossings(spark, folder):
    """Adds the lines up one by one, in the order in which they landed."""
    usage = feeds.accepted(feeds.parse_usage_lines(read_feed(spark, folder, "usage_feed")),
                           [*feeds.USAGE_COLUMNS, "received_at"]).collect()
    limits = {}
    for row in crossings.allowances(read_table(spark, folder, "subscribers"),
                                    read_table(spark, folder, "plans")).collect():
        limits.setdefault(row.customer_id, []).append(row)
    seen, sums, alerts = set(), {}, {}
    for line in sorted(usage, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        amounts = {"data": line.data_usage, "minutes": line.minute_usage, "sms": line.sms_usage}
        if min(amounts.values()) < 0 or line.stat_id in seen:
            continue
        seen.add(line.stat_id)
        for service, amount in amounts.items():
            key = line.customer_id, service
            sums[key] = sums.get(key, 0) + amount
        for limit in limits.get(line.customer_id, ()):
            used = sums[line.customer_id, limit.service]
            key = line.customer_id, limit.tariff_id, limit.service
            if used >= limit.allowance and key not in alerts:
                alerts[key] = (line.stat_id, line.file_name, line.line_no, line.received_at, used, limit.allowance)
    return sorted((*k, *v) for k, v in alerts.items())


def test_alerts_match_adding_line_by_line(spark, folders):
    folder, base = folders["small"], tempfile.mkdtemp(prefix="quotaflow-stream-")
    feed = read_feed(spark, folder, "usage_feed")
    times = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    args = (read_table(spark, folder, "subscribers"), read_table(spark, folder, "plans"),
            f"{base}/state", f"{base}/alerts")
    cuts = [datetime.min.replace(year=1970), *times[2:-1:2], datetime(2100, 1, 1)]
    assert len(cuts) > 2
    for start, stop in zip(cuts, cuts[1:]):
        (feed.where((F.col("received_at") >= start) & (F.col("received_at") < stop))
         .write.mode("append").parquet(f"{base}/landing"))
        ingest.run_until_done(crossings.stream_quota_crossings(
            ingest.feed_lines(spark, f"{base}/landing"), *args, f"{base}/checkpoint"))
    found = spark.read.parquet(f"{base}/alerts").drop("batch")
    expected = plain_crossings(spark, folder)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_repeats_are_dropped_within_the_time_and_state_stays_small(spark):
    """Made-up lines: record 1 is sent again a day later, record 2 changed, record 3 after a month."""
    base, day = tempfile.mkdtemp(prefix="quotaflow-stream-"), datetime(2025, 9, 1)
    deliveries = [(0, ["1,7,1.00,1,1,PAID", "2,7,1.00,1,1,PAID", "3,7,1.00,1,1,PAID"]),
                  (1, ["1,7,1.0,1,1,PAID", "2,7,2.00,1,1,PAID"]),
                  (30, ["4,7,1.00,1,1,PAID"]), (31, ["3,7,1.00,1,1,PAID"]), (62, ["5,7,1.00,1,1,PAID"])]
    for late, lines in deliveries:
        rows = [(f"f{late}.csv", n + 2, line, day + timedelta(days=late)) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, S.FEED_SCHEMA).write.mode("append").parquet(f"{base}/landing")
        queries = crossings.stream_usage_once(ingest.feed_lines(spark, f"{base}/landing"), f"{base}/usage",
                                              f"{base}/checkpoint")
        ingest.run_until_done(queries)
    kept = sorted((r.stat_id, r.file_name) for r in spark.read.parquet(f"{base}/usage").collect())
    assert kept == [(1, "f0.csv"), (2, "f0.csv"), (2, "f1.csv"), (3, "f0.csv"), (3, "f31.csv"),
                    (4, "f30.csv"), (5, "f62.csv")]
    assert queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_lines_are_joined_before_they_are_repeated_per_service(spark):
    day = datetime(2025, 9, 1)
    records = spark.createDataFrame(
        [(n, 7, Decimal(3), 1, 2, day, "f.csv", n) for n in range(1, 5)],
        "stat_id long, customer_id long, data_usage decimal(10,2), minute_usage int, sms_usage int, "
        "received_at timestamp, file_name string, line_no long")
    limits = spark.createDataFrame([(7, 1, "data", 6), (7, 1, "minutes", 50), (7, 2, "sms", 7)],
                                   "customer_id long, tariff_id int, service string, allowance long")
    sums = records.where("stat_id = 1").select("customer_id", *crossings.USED)
    found = crossings.crossings(records.where("stat_id > 1"), sums, limits)
    assert sorted((r.tariff_id, r.service, r.stat_id, r.used) for r in found.collect()) == [
        (1, "data", 2, 6), (2, "sms", 4, 8)]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_joined_lines_and_allowances_are_not_dealt_again(spark):
    """Made-up records; customer 7 has a repeated row, a second plan, an unknown plan and none."""
    day = datetime(2025, 9, 1)
    records = spark.createDataFrame(
        [(n, 7, Decimal(3), 1, 0, day, f"f{n // 3}.csv", n) for n in range(1, 7)] + [(9, 8, Decimal(9), 9, 9, day, "f0.csv", 9)],
        "stat_id long, customer_id long, data_usage decimal(10,2), minute_usage int, sms_usage int, "
        "received_at timestamp, file_name string, line_no long")
    subscribers = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (7, 3), (7, None), (None, 1)], "customer_id long, tariff_id int")
    plans = spark.createDataFrame([(1, 6, 4, 0), (2, 15, 99, 5)],
                                  "tariff_id int, data_limit long, minute_limit int, sms_limit int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        limits = crossings.allowances(subscribers, plans.hint("broadcast"))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = crossings.crossings(records, records.select("customer_id", *crossings.USED).limit(0), limits)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.tariff_id, r.service, r.stat_id, r.used) for r in found.collect()) == [
            (1, "data", 2, 6), (1, "minutes", 4, 4), (2, "data", 5, 15)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 6 and not any("service" in line.split("hashpartitioning")[1] for line in dealt), plan
