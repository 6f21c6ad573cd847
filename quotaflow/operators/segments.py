"""Segments of customers with similar use, found by repeated moves of segment centres.

Each pass reads the customers' profiles once and returns one row per segment.  Profiles are
rounded and summed as decimals, so the order in which rows arrive never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.session import stored

MEASURES = {"data_mb": "data_usage", "minutes": "minute_usage", "messages": "sms_usage"}
SCALED = [f"scaled_{m}" for m in MEASURES]
SLACK = 1.005   # how much farther than the nearest centre a customer's own may be

Centre = tuple[float, ...]


def usage_profiles(history: DataFrame) -> DataFrame:
    """Mean data, minutes and messages per usage record of each customer.

    Records with a null or negative use are left out.
    """
    valid = history.distinct()
    for column in MEASURES.values():
        valid = valid.where(F.col(column) >= 0)
    return valid.groupBy("customer_id").agg(*(
        (F.sum(column).cast("double") / F.count("*")).alias(m) for m, column in MEASURES.items()))


def scale_profiles(profiles: DataFrame) -> DataFrame:
    """``profiles`` with each measure scaled to average 0 and deviation 1 (0 if it never varies)."""
    exact = {m: F.col(m).cast("decimal(14,4)") for m in MEASURES}
    sums = profiles.agg(F.count("*").alias("n"), *(F.sum(v).alias(m) for m, v in exact.items()),
                        *(F.sum(v * v).alias(f"{m}_squared") for m, v in exact.items())).first()
    for m, scaled in zip(MEASURES, SCALED):
        mean = (sums[m] or Decimal(0)) / max(sums.n, 1)
        variance = (sums[f"{m}_squared"] or Decimal(0)) / max(sums.n, 1) - mean * mean
        deviation = math.sqrt(variance) if variance > Decimal("1e-7") else math.inf
        profiles = profiles.withColumn(scaled, F.round((F.col(m) - float(mean)) / deviation, 6))
    return profiles


def _squared_distance(centre: Centre) -> Column:
    return sum((F.col(s) - c) * (F.col(s) - c) for s, c in zip(SCALED, centre))


def _nearest(centres: list[Centre]) -> Column:
    """Number of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*(F.struct(_squared_distance(c).alias("far"), F.lit(i).alias("segment"))
                                 for i, c in enumerate(centres)))).segment


def _least_distance(centres: list[Centre]) -> Column:
    return F.array_min(F.array(*map(_squared_distance, centres)))


def _first_centres(profiles: DataFrame, k: int, seed: int) -> list[Centre]:
    """Up to ``k`` different profiles, each drawn with a chance that grows with its squared
    distance to those before it.  The draws hash the profile, so reruns agree."""
    centres: list[Centre] = []
    while len(centres) < k:
        far = _least_distance(centres) if centres else F.lit(1.0)
        chance = (F.abs(F.xxhash64(F.lit(seed + len(centres)), *SCALED) % 1_000_003) + 1) / 1_000_004.0
        drawn = (profiles.where(far > 0)
                 .agg(F.min(F.struct(-F.log(chance) / far, *SCALED)).alias("drawn")).first().drawn)
        if drawn is None:
            break
        centres.append(tuple(drawn)[1:])
    return centres


def _farthest(profiles: DataFrame, centres: list[Centre]) -> Centre:
    return tuple(profiles.agg(F.max(F.struct(_least_distance(centres), *SCALED)).alias("p")).first().p)[1:]


def _distances(points: list[np.ndarray], centres: list[Centre]) -> np.ndarray:
    """Squared distances [centre, customer]."""
    return np.stack([sum((p - c) * (p - c) for p, c in zip(points, centre)) for centre in centres])


def _count_moves(profiles: DataFrame, centres: list[Centre], before: list[Centre] | None) -> DataFrame:
    """Customers by their nearest centre now (segment) and ``before`` (own, 0 without any).

    Each row has their number ``n``, how many of them are too far from their own centre
    (``moved``), and the sums of their scaled measures in millionths, which are whole numbers.
    """
    names, k = ["n", "moved", *SCALED], len(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), k * k), np.int64)
        for batch in batches:
            points = [c.to_numpy() for c in batch.columns]
            far, rows = _distances(points, centres), np.arange(batch.num_rows)
            own = np.argmin(_distances(points, before), axis=0) if before else np.zeros_like(rows)
            moved = far[own, rows] > far.min(axis=0) * SLACK ** 2 + 1e-12
            place = np.argmin(far, axis=0) * k + own
            for sums, values in zip(total, [np.ones_like(rows), moved, *(np.rint(p * 1e6) for p in points)]):
                np.add.at(sums, place, values.astype(np.int64))
        met = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (met // k, met % k, *total[:, met])],
                                         names=["segment", "own", *names])
    return (profiles.select(*SCALED).mapInArrow(run, ", ".join(f"{c} bigint" for c in ("segment", "own", *names)))
            .groupBy("segment", "own").agg(*(F.sum(c).alias(c) for c in names)))


def _settled_centres(profiles: DataFrame, centres: list[Centre]) -> tuple[list[Centre], list[int]]:
    """Centres whose nearest customers have, within SLACK, their segment's average as nearest centre;
    and the segments in ascending order of data use."""
    before = None
    while True:
        found = _count_moves(profiles, centres, before).collect()
        if before is not None and not any(r.moved for r in found):
            use = (profiles.groupBy(_nearest(before).alias("own"))
                   .agg(F.count("*").alias("n"), F.sum(F.col("data_mb").cast("decimal(20,6)")).alias("data_mb")))
            mean = {r.own: r.data_mb / r.n for r in use.collect()}
            return before, sorted(mean, key=lambda i: (mean[i], centres[i]))
        means = []
        for i in range(len(centres)):
            rows = [r for r in found if r.segment == i]
            n = sum(r.n for r in rows)
            means.append(tuple(float(Decimal(sum(r[s] for r in rows)).scaleb(-6) / n) for s in SCALED) if n else None)
        if None in means:   # a segment lost all its customers: it starts again far from the others
            rest = [m for m in means if m]
            centres, before = [m or _farthest(profiles, rest) for m in means], None
        else:
            centres, before = means, centres


def segment_customers(profiles: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``profiles`` with ``segment``, from 0, in ascending order of average data use.

    A customer's own segment centre is the nearest one, or farther by less than 1%.  With fewer
    than ``k`` different profiles there are as many segments as profiles.
    """
    columns = profiles.columns
    scaled = stored(scale_profiles(stored(profiles, "usage-profiles")), "scaled-profiles")
    centres = _first_centres(scaled, k, seed)
    if not centres:
        return scaled.select(*columns, F.lit(0).alias("segment"))
    centres, order = _settled_centres(scaled, centres)
    number = F.array(*(F.lit(order.index(i)) for i in range(len(centres))))
    return scaled.select(*columns, F.element_at(number, _nearest(centres) + 1).alias("segment"))


def usage_segments(history: DataFrame, k: int = 5) -> DataFrame:
    """Customers in ``k`` segments of similar mean data, minute and message use."""
    return segment_customers(usage_profiles(history), k)
