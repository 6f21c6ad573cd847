"""Alerts on used-up allowances while usage files keep arriving.

Every micro-batch adds three folders, named after it: the usage records it was first to deliver,
the sums of all customers after it, and its alerts.  A micro-batch that is run again after a stop
reads only what earlier ones left and writes its own folders anew, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotaflow.sources import feeds

SERVICES = {"data": ("data_usage", "data_limit"), "minutes": ("minute_usage", "minute_limit"),
            "sms": ("sms_usage", "sms_limit")}
USED = [used for used, _ in SERVICES.values()]
DELIVERY = ["received_at", "file_name", "line_no"]


def _first_deliveries(lines: DataFrame) -> DataFrame:
    """The first line of each record among ``lines``, without negative usage."""
    usage = feeds.accepted(feeds.parse_usage_lines(lines), [*feeds.USAGE_COLUMNS, "received_at"])
    return (usage.where(F.least(*USED) >= 0).groupBy("stat_id")
            .agg(F.min_by(F.struct("customer_id", *USED, *DELIVERY), F.struct(*DELIVERY)).alias("first"))
            .select("stat_id", "first.*"))


def allowances(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's included services: customer_id, tariff_id, service and allowance."""
    services = F.inline(F.array(*(F.struct(F.lit(name).alias("service"), F.col(limit).cast("bigint").alias("allowance"))
                                  for name, (_, limit) in SERVICES.items())))
    # Dealt by customer, as the joins with usage need them, before each row becomes one per service.
    held = subscribers.select("customer_id", "tariff_id").distinct().repartition("customer_id")
    return held.join(plans.select("tariff_id", services).where("allowance > 0"), "tariff_id")


def crossings(records: DataFrame, sums: DataFrame, limits: DataFrame) -> DataFrame:
    """The record with which each customer's sum first reaches an allowance.

    ``sums`` holds what the customers used before ``records``.  Sums per file tell in which file
    a limit is reached, and only that file's lines are added up one by one, so a customer with
    very many records is never gathered in one task.
    """
    files = records.groupBy("customer_id", "received_at", "file_name").agg(*(F.sum(u).alias(u) for u in USED))
    earlier = (Window.partitionBy("customer_id").orderBy("received_at", "file_name")
               .rowsBetween(Window.unboundedPreceding, -1))
    files = files.join(sums.select("customer_id", *(F.col(u).alias(f"_{u}") for u in USED)), "customer_id", "left")

    def of_service(columns: dict[str, Column]) -> Column:
        """The value that belongs to the row's service."""
        return F.coalesce(*(F.when(F.col("service") == name, c) for name, c in columns.items())).cast("decimal(20,2)")

    # Rows take the services of the other side, so none is repeated before it is joined.
    zero = F.lit(0)
    before = {name: F.coalesce(F.col(f"_{u}"), zero) + F.coalesce(F.sum(u).over(earlier), zero)
              for name, (u, _) in SERVICES.items()}
    files = files.select("*", *(c.alias(f"before_{name}") for name, c in before.items()))
    reached = (files.join(limits, "customer_id")
               .select("customer_id", "received_at", "file_name", "tariff_id", "service", "allowance",
                       of_service({name: F.col(f"before_{name}") for name in SERVICES}).alias("before"),
                       of_service({name: F.col(u) for name, (u, _) in SERVICES.items()}).alias("in_file"))
               .where("before < allowance AND before + in_file >= allowance").drop("in_file"))
    lines = (records.join(reached, ["customer_id", "received_at", "file_name"])
             .withColumn("amount", of_service({name: F.col(u) for name, (u, _) in SERVICES.items()})))
    # A limit is reached in one file, so the lines can stay where the join has brought them.
    so_far = (Window.partitionBy("customer_id", "received_at", "file_name", "tariff_id", "service").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, 0))
    used = (F.col("before") + F.sum("amount").over(so_far)).cast("decimal(20,2)")
    return (lines.withColumn("used", used).where("used >= allowance AND used - amount < allowance")
            .select("customer_id", "tariff_id", "service", "stat_id", "file_name", "line_no", "received_at",
                    "used", "allowance"))


def stream_quota_crossings(lines: DataFrame, subscribers: DataFrame, plans: DataFrame, state: str,
                           output: str, checkpoint: str) -> list[StreamingQuery]:
    """Append one alert to ``output`` when a customer's summed usage first reaches an allowance.

    The files must arrive in the order in which they count.  ``state`` keeps one month: start the
    next with new folders.  Of the sums in it only the newest are needed.
    """
    limits = allowances(subscribers, plans)

    def add_files(batch: DataFrame, number: int) -> None:
        spark: SparkSession = batch.sparkSession
        new = _first_deliveries(batch)
        sums = new.select("customer_id", *USED).limit(0)
        if number:
            known = spark.read.parquet(f"{state}/records").where(F.col("batch") < number)
            new = new.join(known.select("stat_id"), "stat_id", "left_anti")
            sums = spark.read.parquet(f"{state}/sums/batch={number - 1}")
        new.write.mode("overwrite").parquet(f"{state}/records/batch={number}")
        new = spark.read.schema(new.schema).parquet(f"{state}/records/batch={number}")
        crossings(new, sums, limits).write.mode("overwrite").parquet(f"{output}/batch={number}")
        (sums.select("customer_id", *USED).union(new.select("customer_id", *USED)).groupBy("customer_id")
         .agg(*(F.sum(u).cast("decimal(20,2)").alias(u) for u in USED))
         .write.mode("overwrite").parquet(f"{state}/sums/batch={number}"))

    return [lines.writeStream.foreachBatch(add_files).option("checkpointLocation", checkpoint)
            .queryName("quota_crossings").trigger(availableNow=True).start()]


def stream_usage_once(lines: DataFrame, output: str, checkpoint: str, within: str = "14 days") -> list[StreamingQuery]:
    """Append parsed usage lines to ``output``, without exact repeats that arrive ``within`` a time.

    Records older than that, counted back from the newest file, leave the streaming state, which
    therefore stops growing.  Lines that changed in between are kept.
    """
    usage = feeds.accepted(feeds.parse_usage_lines(lines), [*feeds.USAGE_COLUMNS, "received_at"])
    once = (usage.withWatermark("received_at", within)
            .dropDuplicatesWithinWatermark([c for c in feeds.USAGE_COLUMNS if c not in ("file_name", "line_no")]))
    return [once.writeStream.format("parquet").outputMode("append").option("path", output)
            .option("checkpointLocation", checkpoint).queryName("usage_once").trigger(availableNow=True).start()]
