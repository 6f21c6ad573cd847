from collections import Counter

from quotaflow import schema as S
from quotaflow.plans import catalog, merges, plan_counts, publish
from quotaflow.sources.tables import read_feed, read_table


def recount(subscribers):
    """Customers per plan, counted row by row."""
    return Counter(plan for _, plan in {(r.customer_id, r.tariff_id) for r in subscribers.collect()})


def counted(counts):
    return {r.tariff_id: r.customer_count for r in counts.collect()}


def test_counts_follow_merges_and_other_changes(spark, folders):
    for folder in (folders["small"], folders["odd"]):
        ns = catalog.new_namespace(spark, "plan_counts")
        table, counts = f"{ns}.{S.SUBSCRIBERS}", f"{ns}.{S.PLAN_COUNTS}"
        feed, plans = read_feed(spark, folder, "customer_feed"), read_table(spark, folder, S.PLANS)
        publish.publish(read_table(spark, folder, S.SUBSCRIBERS), ns, S.SUBSCRIBERS)
        assert counted(plan_counts.current_counts(spark, ns)) == recount(spark.table(table))

        # Delivered again, old customers move to the plan that their new line names.
        for _ in range(2):
            assert counted(plan_counts.merge_and_count(spark, ns, feed, plans)) == recount(spark.table(table))

        # A merge that keeps no counts leaves old ones behind, which the next run notices.
        merges.merge_subscribers(spark, ns, feed.limit(0), plans)
        publish.publish(spark.table(counts).limit(1), ns, S.PLAN_COUNTS)
        assert counted(plan_counts.current_counts(spark, ns)) == recount(spark.table(table))


def test_only_changed_customers_are_counted(spark):
    ns = catalog.new_namespace(spark, "plan_counts")
    plans = spark.createDataFrame([(1, "A", None, 0, 0, 0), (2, "B", None, 0, 0, 0)], S.PLANS_SCHEMA)
    members = [(7, "Ada", "BURSA", None, 1), (7, "Ada", "BURSA", None, 2), (8, "Can", "BURSA", None, None)]
    publish.publish(spark.createDataFrame(members, S.SUBSCRIBERS_SCHEMA), ns, S.SUBSCRIBERS)
    assert counted(plan_counts.current_counts(spark, ns)) == {1: 1, 2: 1, None: 1}
    # Counts made up for the test show that unchanged customers are not looked at again.
    publish.publish(spark.createDataFrame([(1, 101), (2, 1), (None, 1)], S.PLAN_COUNTS_SCHEMA), ns, S.PLAN_COUNTS)
    lines = ["CUSTOMER_ID,NAME,CITY,SIGNUP_DATE,TARIFF_ID", "7,Ada,BURSA,1/2/2025,1", "9,Ece,BURSA,1/2/2025,1"]
    feed = spark.createDataFrame([("c.csv", k, line) for k, line in enumerate(lines, 1)],
                                 "file_name string, line_no bigint, line string"
                                 ).selectExpr("*", "timestamp'2025-10-01' AS received_at")
    assert counted(plan_counts.merge_and_count(spark, ns, feed, plans)) == {1: 102, None: 1}
