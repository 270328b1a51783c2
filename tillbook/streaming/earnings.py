"""Daily earnings kept current as income and expense rows arrive.

The per-day totals are a streaming aggregation in update mode; there is no watermark,
because a back-dated row must still change its day (the state holds one row per
calendar day, so it stays small). Each micro-batch's updated days replace those days in
a sink table published as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import SUM_MONEY, sum_money
from tillbook.operators.ledger import SERVICE_LINES, ledger_entries
from tillbook.streaming.common import (
    base_for_batch,
    checkpoint_path,
    current,
    publish,
    sink_root,
    start_with_partitions,
    table_stream,
)

SINK = "daily_earnings"
EARNINGS_SCHEMA = ("date_key date, ps_gaming decimal(28,2), cyber_services decimal(28,2), movie_rentals decimal(28,2), "
                   "other_income decimal(28,2), total_income decimal(28,2), total_expenses decimal(28,2), "
                   "net_total decimal(28,2)")


def earnings_updates(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """The streaming aggregate: running per-day totals (same measures as the batch report)."""
    entries = ledger_entries(income=income, expenses=expenses)
    is_income = F.col("kind") == "income"
    lines = [sum_money(F.when(is_income & (F.col("category") == cat), F.col("amount"))).alias(name)
             for cat, name in SERVICE_LINES]
    return (entries.groupBy("date_key")
            .agg(*lines, sum_money(F.when(is_income, F.col("amount"))).alias("total_income"),
                 sum_money(F.when(~is_income, F.col("amount"))).alias("total_expenses"))
            .withColumn("net_total", (F.col("total_income") - F.col("total_expenses")).cast(SUM_MONEY)))


def run_stream_daily_earnings(spark: SparkSession, folder: str, run: str = "default",
                              max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> str:
    """Process every file that has arrived in ``folder`` (then stop) and return the sink root.

    Progress is kept in the checkpoint, so calling again with the same ``run`` continues
    where the last call stopped and counts no row twice.
    """
    income = table_stream(spark, folder, "income", max_files_per_trigger)
    expenses = table_stream(spark, folder, "expenses", max_files_per_trigger)
    root = sink_root(spark, "daily_earnings", run)

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = base_for_batch(batch.sparkSession, root, SINK, batch_id)
        new = batch if old is None else (old.join(batch.select("date_key"), "date_key", "left_anti")
                                         .select(*batch.columns).unionByName(batch))
        publish(new, root, SINK, batch_id)

    writer = (earnings_updates(income, expenses).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path(spark, "daily_earnings", run))
              .foreachBatch(merge).trigger(availableNow=True))
    q = start_with_partitions(writer, spark, state_partitions)
    q.awaitTermination()
    return root


def stream_daily_earnings(spark: SparkSession, folder: str, run: str = "default",
                          state_partitions: int | None = None) -> DataFrame:
    """Run the stream over the files in ``folder`` and return the per-day sink table."""
    root = run_stream_daily_earnings(spark, folder, run, state_partitions=state_partitions)
    out = current(spark, root, SINK)
    if out is None:
        return spark.createDataFrame([], EARNINGS_SCHEMA)
    return out
