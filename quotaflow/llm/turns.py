"""Helpers for tables of conversation turns, where one conversation may hold very many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.texts import spare_name
from quotaflow.session import stored


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """``rows`` with a column ``name`` that counts from 1 within each ``group``, in ``order``.

    ``group`` is a bigint; rows without one are left out.  Nulls come first, and rows equal in
    ``order`` follow each other in any order.  The rows are sorted in ranges of equal size, so a
    group with very many rows is spread over several tasks, each counting its own part.
    """
    tie, part = spare_name(rows, "_tie"), spare_name(rows, "_part")
    by = [group, *order, tie]
    in_order = (rows.where(F.col(group).isNotNull()).withColumn(tie, F.monotonically_increasing_id())
                .repartitionByRange(*by).sortWithinPartitions(*by).drop(tie))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy()
            starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) + 1
            if groups[0] == last:
                place[:starts[1] if len(starts) > 1 else None] += seen
            last, seen = groups[-1], place[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(place, pa.int64()), pa.array(np.full(len(groups), task), pa.int32())],
                [*batch.schema.names, name, part])

    schema = T.StructType([*in_order.schema.fields, T.StructField(name, T.LongType()),
                           T.StructField(part, T.IntegerType())])
    counted = stored(in_order.mapInArrow(count, schema), "numbered-rows")
    # Only the first group of a task can have rows in earlier tasks: one row a task at most.
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    moved = (counted.groupBy(group, part).agg(F.max(name).alias("_rows"))
             .select(group, part, F.sum("_rows").over(earlier).alias("_moved")).where("_moved > 0"))
    return (counted.join(F.broadcast(moved), [group, part], "left")
            .withColumn(name, F.col(name) + F.coalesce("_moved", F.lit(0)))
            .select(*rows.columns, name))


def joined_sha256(parts: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """``keys`` (bigints) and sha256, the digest of a key's texts, joined by ``separator`` in ``order``.

    The joined text is never held whole: its parts go through the digest one after the other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            found = []
            for *key, part in zip(*(batch.column(c).to_pylist() for c in [*keys, text])):
                if key == current:
                    state.update(separator.encode())
                else:
                    found.append((current, state))
                    current, state = key, hashlib.sha256()
                state.update(part.encode())
            yield rows(found)
        yield rows([(current, state)])

    def rows(found: list) -> pa.RecordBatch:
        found = [[*key, state.hexdigest()] for key, state in found if key is not None]
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)

    names = [*keys, "sha256"]
    schema = pa.schema([*((k, pa.int64()) for k in keys), ("sha256", pa.string())])
    return (parts.select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
            .mapInArrow(digest, ", ".join([*(f"{k} bigint" for k in keys), "sha256 string"])))
