"""Creating, loading, publishing and laying out tables in a catalog namespace."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.plans import catalog, layout, loads, merges, publish
from quotaflow.sources.tables import read_feed, read_table


@pytest.fixture()
def ns(spark):
    return catalog.new_namespace(spark, "quotaflow_test")


def test_create_tables_is_repeatable_and_reset_empties(spark, ns, folders):
    listing = catalog.create_tables(spark, ns).collect()
    assert [(r.table_name, r.position, r.column_name) for r in listing][:2] == [
        ("plans", 1, "tariff_id"), ("plans", 2, "name")]
    assert len(listing) == 17
    spark.sql(f"INSERT INTO {ns}.plans SELECT * FROM parquet.`{folders['small']}/plans.parquet`")
    catalog.create_tables(spark, ns)
    assert spark.table(f"{ns}.plans").count() == 10
    catalog.create_tables(spark, ns, reset=True)
    assert spark.table(f"{ns}.plans").count() == 0


def test_data_dictionary_has_every_table_and_column(spark, ns):
    catalog.create_tables(spark, ns)
    rows = catalog.data_dictionary(spark, ns).collect()
    assert len(rows) == 20
    assert all(r.description for r in rows)
    assert sum(r.column_name is None for r in rows) == 3


def test_publish_swaps_whole_table(spark, ns, folders):
    plans = read_table(spark, folders["small"], "plans")
    first = publish.publish(plans, ns, "plans")
    assert first.published and spark.table(f"{ns}.plans").count() == 10
    smaller = plans.where("tariff_id <= 3")
    publish.publish(smaller, ns, "plans")
    assert spark.table(f"{ns}.plans").count() == 3
    refused = publish.publish(plans, ns, "plans", expected_rows=99)
    assert not refused.published and spark.table(f"{ns}.plans").count() == 3


def test_a_stop_at_any_step_keeps_the_rows(spark, ns, folders, monkeypatch):
    plans = read_table(spark, folders["small"], "plans")
    publish.publish(plans, ns, "plans")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("write_version", "read_version", "switch_to"):
        with monkeypatch.context() as patch:
            patch.setattr(publish, step, stop)
            with pytest.raises(KeyboardInterrupt):
                publish.publish(plans.limit(2), ns, "plans")
        refused = loads.load_plans(spark, read_feed(spark, folders["small"], "plan_feed"), ns)
        assert not refused.published
        assert spark.table(f"{ns}.plans").count() == 10
    publish.publish(spark.table(f"{ns}.plans").limit(2), ns, "plans")
    assert spark.table(f"{ns}.plans").count() == 2
    catalog.create_tables(spark, ns)
    assert all(r.description for r in catalog.data_dictionary(spark, ns).collect())


def test_invalid_plan_batch_is_not_written(spark, ns, folders):
    outcome = loads.load_plans(spark, read_feed(spark, folders["small"], "plan_feed"), ns)
    assert outcome.accepted_count == 11 and outcome.rejected_count == 1
    assert not outcome.published
    assert outcome.violations["primary_key"] == 1 and outcome.violations["range"] == 1
    assert spark.table(f"{ns}.plans").count() == 0


def test_valid_plan_batch_is_published(spark, ns):
    # Made-up plan file: two clean plans.
    lines = ["TARIFF_ID,NAME,MONTHLY_FEE,DATA_LIMIT,MINUTE_LIMIT,SMS_LIMIT",
             '1, Genç ,"99,90",1024,100,100', "2,Mesaj,150,0,0,1000"]
    feed = spark.createDataFrame(
        [("t.csv", i + 1, l, datetime.datetime(2025, 10, 1)) for i, l in enumerate(lines)],
        S.FEED_SCHEMA)
    outcome = loads.load_plans(spark, feed, ns)
    assert outcome.published and outcome.table_rows == 2
    got = {r.tariff_id: (r.name, r.monthly_fee) for r in spark.table(f"{ns}.plans").collect()}
    assert got == {1: ("Genç", Decimal("99.90")), 2: ("Mesaj", Decimal("150.00"))}


def test_reload_guards_populated_table_and_keeps_rows_on_failure(spark, ns, folders):
    usage = read_table(spark, folders["small"], "usage_stats")
    subs = read_table(spark, folders["small"], "subscribers")
    feed = read_feed(spark, folders["small"], "usage_feed")
    publish.publish(usage, ns, "usage_stats")
    before = spark.table(f"{ns}.usage_stats").count()
    kept = loads.reload_usage_table(spark, ns, feed, subs, replace=False)
    assert not kept.published and spark.table(f"{ns}.usage_stats").count() == before
    refused = loads.reload_usage_table(spark, ns, feed, subs, replace=True)
    assert not refused.published
    assert spark.table(f"{ns}.usage_stats").exceptAll(usage).isEmpty()
    assert spark.table(f"{ns}.usage_stats").count() == before


def test_clustered_layout_and_inventory(spark, ns, folders):
    for table in S.TABLES:
        df = read_table(spark, folders["odd"], table)
        if table == "usage_stats":
            df = df.unionByName(df.limit(1).withColumn("payment_status", F.lit("")))
        publish.publish(df, ns, table)
    before = {t: spark.table(f"{ns}.{t}") for t in S.TABLES}
    rows = {t: sorted(map(repr, df.collect())) for t, df in before.items()}
    inv = {r.table_name: r for r in layout.write_clustered_tables(
        spark, ns, before["subscribers"], before["usage_stats"]).collect()}
    assert inv["subscribers"].layout_columns == ["city", "customer_id", "signup_date", "tariff_id"]
    assert inv["usage_stats"].layout_columns == ["customer_id", "payment_status", "stat_id"]
    assert inv["plans"].layout_columns == []
    for table in S.TABLES:
        assert sorted(map(repr, spark.table(f"{ns}.{table}").collect())) == rows[table]
        assert inv[table].row_count == len(rows[table])
    counts = {r.table_name: r.row_count for r in catalog.verify_load(spark, ns).collect()}
    assert counts == {t: len(found) for t, found in rows.items()}


def _feed(spark, name, lines):
    """Made-up landed lines; the first one stands for the header."""
    day = datetime.datetime(2025, 10, 1)
    return spark.createDataFrame([(name, i, line, day) for i, line in enumerate(["h", *lines], 1)],
                                 S.FEED_SCHEMA)


def test_clean_batch_is_published_and_refused_one_is_not(spark, ns):
    plans = _feed(spark, "p.csv", ["1,Mini,10,100,10,10"])
    customers = _feed(spark, "c.csv", ["7,Ada,IZMIR,1/2/2025,1", "8,Can,BURSA,2/2/2025,1"])
    usage = _feed(spark, "u.csv", ["1,7,5.5,1000000,3,PAID", "2,8,1,2,3,LATE", "broken"])
    assert loads.load_plans(spark, plans, ns).published
    assert loads.load_subscribers(spark, customers, spark.table(f"{ns}.plans"), ns).published
    subscribers = spark.table(f"{ns}.subscribers")
    outcome = loads.load_usage(spark, usage, subscribers, ns)
    assert (outcome.published, outcome.table_rows, outcome.rejected_count) == (True, 2, 1)
    stranger = _feed(spark, "v.csv", ["3,9,1,1,1,PAID", "also broken"])
    refused = loads.load_usage(spark, stranger, subscribers, ns)
    assert not refused.published and refused.violations["foreign_key"] == 1
    assert spark.table(f"{ns}.usage_stats").count() == 2
    loads.load_usage(spark, usage, subscribers, ns)
    assert sorted(r.raw for r in spark.table(f"{ns}.rejected_lines").collect()) == [
        "also broken", "broken"]
    one = _feed(spark, "w.csv", ["5,7,1,1,1,PAID"])
    assert not loads.reload_usage_table(spark, ns, one, subscribers).published
    assert loads.reload_usage_table(spark, ns, one, subscribers, replace=True).rows == 1
    small_usage = _feed(spark, "u.csv", ["1,7,5.5,10,3,PAID"])
    report = loads.full_refresh(spark, ns, plans, customers, small_usage).collect()
    assert [(r.table_name, r.published, r.row_count) for r in report] == [
        ("plans", True, 1), ("subscribers", True, 2), ("usage_stats", True, 1)]


def test_clean_usage_takes_the_latest_usable_line(spark, ns):
    subscribers = spark.createDataFrame([(7, "Ada", "IZMIR", None, 1)] * 2, S.SUBSCRIBERS_SCHEMA)
    feed = _feed(spark, "u.csv", ["1,7,1,1,1,PAID", "1,7,2,1,1,LATE", "1,7,-3,1,1,paid",
                                  "2,9,1,1,1,PAID", "x"])
    for _ in range(2):
        got = merges.publish_clean_usage(spark, ns, feed, subscribers).collect()
        assert [(r.stat_id, r.data_usage, r.line_no) for r in got] == [(1, Decimal("2.00"), 3)]
        aside = {r.line_no: r.reason for r in spark.table(f"{ns}.quarantined_lines").collect()}
        assert aside == {4: "negative_usage,payment_status", 5: "unknown_customer"}
        assert spark.table(f"{ns}.rejected_lines").count() == 1
    merges.publish_clean_usage(spark, ns, _feed(spark, "e.csv", ["x"]), subscribers)
    assert spark.table(f"{ns}.usage_records").count() == 1


def test_usage_lines_are_checked_without_a_shuffle(spark, ns, monkeypatch):
    """Made-up lines: customer 7 is known, twice; customer 8 isn't, and one line has no number."""
    keep, plans = merges.keep_rejects, []

    def noted(namespace, feed, lines, *table):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        keep(namespace, feed, lines, *table)

    monkeypatch.setattr(merges, "keep_rejects", noted)
    subscribers = spark.createDataFrame([(7, "A", "B", None, 1)] * 2 + [(9, None, None, None, None)], S.SUBSCRIBERS_SCHEMA)
    feed = _feed(spark, "a.csv", ["1,7,1.00,1,1,PAID", "2,8,1.00,1,1,PAID", "3,7,-1.00,1,1,PAID", "4,8,1.00,1,1,",
                                  "x,8,1.00,1,1,PAID", "1,7,2.00,1,1,LATE"])
    found = merges.publish_clean_usage(spark, ns, feed, subscribers)
    assert [(r.stat_id, r.payment_status) for r in found.collect()] == [(1, "LATE")]
    aside = spark.table(f"{ns}.quarantined_lines").select("line_no", "reason").collect()
    assert sorted(map(tuple, aside)) == [(3, "unknown_customer"), (4, "negative_usage"),
                                         (5, "unknown_customer,payment_status")]
    assert spark.table(f"{ns}.rejected_lines").count() == 1
    assert len(plans) == 2 and "BroadcastHashJoin" in plans[1] and "hashpartitioning" not in plans[1]


def test_merge_replaces_known_customers_and_keeps_others(spark, ns):
    day = datetime.date(2025, 2, 1)
    old = [(7, "Ada", "IZMIR", day, 1), (7, "Ada", None, day, 1), (8, None, None, None, None),
           (8, None, None, None, None)]
    publish.publish(spark.createDataFrame(old, S.SUBSCRIBERS_SCHEMA), ns, "subscribers")
    plans = spark.createDataFrame([(1, "Mini", Decimal(10), 0, 0, 0)], S.PLANS_SCHEMA)
    feed = _feed(spark, "c.csv", ["7,Ada,BURSA,1/2/2025,1", "9,Can,BURSA,1/2/2025,1",
                                  "9,Can,IZMIR,1/2/2025,2", "8,,IZMIR,1/2/2025,1"])
    want = [(7, "Ada", "BURSA", day, 1), old[2], old[3], (9, "Can", "BURSA", day, 1)]
    for _ in range(2):
        got = merges.merge_subscribers(spark, ns, feed, plans).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
        assert spark.table(f"{ns}.quarantined_lines").count() == 2


def test_closed_month_is_archived_once(spark, ns):
    usage = spark.createDataFrame([(1, 7, Decimal(1), 1, 1, "PAID")] * 2
                                  + [(2, 8, Decimal(1), 1, 1, None), (3, 9, None, 1, 1, "LATE")],
                                  S.USAGE_SCHEMA)
    subscribers = spark.createDataFrame([(7, "a", "b", None, 1), (7, "c", "d", None, 1),
                                         (8, "a", "b", None, 1), (8, "a", "b", None, None)],
                                        S.SUBSCRIBERS_SCHEMA)
    month = datetime.date(2025, 8, 31)
    first = merges.archive_usage_month(spark, ns, usage, subscribers, month)
    assert sorted((r.stat_id, r.billing_month.day, r.tariff_id or 0) for r in first.collect()) == [
        (1, 1, 1), (1, 1, 1), (2, 1, 0), (3, 1, 0)]
    assert merges.archive_usage_month(spark, ns, usage.limit(1), subscribers, month).count() == 4
    assert merges.archive_usage_month(spark, ns, usage.where("stat_id = 2"), subscribers, month,
                                      replace=True).count() == 1
    assert merges.archive_usage_month(spark, ns, usage.limit(0), subscribers, month,
                                      replace=True).count() == 1


def test_a_closed_month_is_looked_up_without_reading_other_months(spark, tmp_path):
    days = [datetime.date(2024, 1, 31), datetime.date(2024, 2, 1), datetime.date(2024, 2, 29), datetime.date(2024, 3, 1), None]
    spark.createDataFrame([(d,) for d in days], "billing_month date").write.parquet(f"{tmp_path}/history")
    found = spark.read.parquet(f"{tmp_path}/history").where(merges._in_month(datetime.date(2024, 2, 10)))
    assert sorted(r.billing_month for r in found.collect()) == days[1:3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 2024-02-01" in plan and "<= 2024-02-29" in plan and "trunc" not in plan


def test_clean_subscribers_settles_and_sets_aside(spark, ns):
    """Made-up customers: 1 differs only in spelling, 2 was changed, 3 disagrees, 4 has no city, 5 no such plan."""
    day, later = datetime.date(2025, 1, 1), datetime.date(2025, 2, 1)
    rows = [(1, " Ada ", "i̇zmir", day, 1), (1, "Ada", "İZMIR ", day, 1), (2, "Can", "VAN", day, 1),
            (2, "Can", "VAN", day, 2), (3, "Ece", "VAN", day, 1), (3, "Ece", "VAN", later, 1),
            (4, "Ali", " ", day, 1), (5, "Ege", "VAN", day, 99), (6, "x" * 51, "VAN", day, 1)]
    subscribers = spark.createDataFrame(rows, S.SUBSCRIBERS_SCHEMA)
    saved = [(1, 2, "Can", "muş", day, 2, datetime.datetime(2025, 3, 1)),
             (2, 2, "Can", "van", day, 1, datetime.datetime(2025, 2, 1))]
    versions = spark.createDataFrame(saved, S.SUBSCRIBER_VERSIONS_SCHEMA)
    plans = spark.createDataFrame([(i, "P", Decimal(1), 1, 1, 1) for i in (1, 2)], S.PLANS_SCHEMA)
    expected = [(1, "Ada", "İZMIR", day, 1), (2, "Can", "MUŞ", day, 2)]
    found = merges.clean_subscribers(spark, ns, subscribers, versions, plans)
    assert sorted(map(tuple, found.collect())) == expected
    aside = {r.customer_id: r.reason for r in spark.table(f"{ns}.quarantined_subscribers").collect()}
    assert aside == {3: "rows_disagree,missing_value", 4: "missing_value", 5: "unknown_plan", 6: "text_width"}
    again = merges.clean_subscribers(spark, ns, found, versions, plans)
    assert sorted(map(tuple, again.collect())) == expected


def test_rollover_changes_both_tables_or_none(spark, ns, folders, monkeypatch):
    feed, subscribers = (read_feed(spark, folders["small"], "usage_feed"),
                         read_table(spark, folders["small"], "subscribers"))
    august = datetime.date(2025, 8, 1)

    def close(lines=feed):
        done = merges.month_end_rollover(spark, ns, lines, subscribers, august)
        return done, *(spark.table(f"{ns}.{t}").count() for t in ("usage_history", "usage_stats"))

    assert close() == (False, 0, 0)
    usage = read_table(spark, folders["small"], "usage_stats")
    publish.publish(usage, ns, "usage_stats")
    old = usage.count()
    assert close(feed.limit(0)) == (False, 0, old)

    def stop(*_):
        raise RuntimeError("stopped between both tables")

    with monkeypatch.context() as broken:
        switched = []
        broken.setattr(merges, "switch_to", lambda *a: stop() if switched else switched.append(publish.switch_to(*a)))
        with pytest.raises(RuntimeError):
            close()
    clean = merges.publish_clean_usage(spark, catalog.new_namespace(spark), feed, subscribers)
    assert close() == (False, old, clean.count())
    records = spark.table(f"{ns}.usage_stats")
    assert records.exceptAll(clean.select(*records.columns)).isEmpty()
    assert close() == (False, old, clean.count())
