"""Customer segments: known groups are found, and the promised distances hold."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotaflow import runners
from quotaflow.operators.segments import segment_customers

PROFILE = "customer_id bigint, data_mb double, minutes double, messages double"


def check_distances(rows, k):
    """Every customer's own centre is at most 1% farther than the nearest one."""
    columns = list(zip(*(r[1:4] for r in rows)))
    means = [math.fsum(c) / len(c) for c in columns]
    spread = [math.sqrt(math.fsum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]
    points = [[(x - m) / s if s else 0.0 for x, m, s in zip(r[1:4], means, spread)] for r in rows]
    members = defaultdict(list)
    for row, point in zip(rows, points):
        members[row.segment].append(point)
    assert sorted(members) == list(range(k))
    centres = {s: [math.fsum(c) / len(c) for c in zip(*ps)] for s, ps in members.items()}
    for row, point in zip(rows, points):
        assert math.dist(point, centres[row.segment]) <= 1.01 * min(
            math.dist(point, c) for c in centres.values()) + 1e-9
    use = defaultdict(list)
    for row in rows:
        use[row.segment].append(row.data_mb)
    averages = [sum(use[s]) / len(use[s]) for s in range(k)]
    assert averages == sorted(averages)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_usage_history(spark, folders, which):
    rows = runners.usage_segments(spark, folders[which]).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    check_distances(rows, 5)
    again = runners.usage_segments(spark, folders[which]).repartition(3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_known_groups_are_found(spark):
    rng = random.Random(2)
    groups = [(100, 50, 0), (9000, 60, 5), (500, 1900, 10), (20000, 2000, 900)]
    rows = [(i, *(abs(x + rng.gauss(0, 5)) for x in groups[i % 4])) for i in range(800)]
    found = segment_customers(spark.createDataFrame(rows, PROFILE), 4).collect()
    assert {(r.customer_id % 4, r.segment) for r in found} == {(0, 0), (2, 1), (1, 2), (3, 3)}


def test_few_or_equal_profiles(spark):
    same = spark.createDataFrame([(i, 5.0, float(i % 2), 0.0) for i in range(9)], PROFILE)
    found = segment_customers(same, 5).collect()
    assert {(r.minutes, r.segment) for r in found} in ({(0.0, 0), (1.0, 1)}, {(0.0, 1), (1.0, 0)})
    assert {r.segment for r in segment_customers(same.where("minutes = 0"), 5).collect()} == {0}
    assert segment_customers(same.limit(0), 5).count() == 0


def test_profiles_are_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        worked_out.add(1)
        return value
    rows = spark.createDataFrame([(i, float(i % 7), float(i % 5), 1.0) for i in range(50)], PROFILE)
    assert segment_customers(rows.withColumn("data_mb", counted("data_mb")), 3).count() == 50
    assert worked_out.value == 50
