"""Bounded chat history kept per conversation as messages arrive.

Every batch adds its own file set: the ``2 * max_pairs`` highest turns of each conversation
it touches, with the time of the conversation's latest message in the batch. What a batch
writes depends on the batch alone, and no message is too late to count. Reading merges the
batches, keeps the highest turns and leaves out conversations that were idle for an hour at
the newest message time seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.chat import IDLE_LIMIT
from tillbook.streaming.common import batch_version, checkpoint_path, sink_root

HISTORY_SCHEMA = "conv_id bigint, turn bigint, role string, text string, last_ts timestamp"


def _latest_turns(messages: DataFrame, max_pairs: int) -> DataFrame:
    """The highest turns of each conversation; ``last_ts`` becomes the conversation's latest time."""
    conversation = Window.partitionBy("conv_id")
    newest_first = conversation.orderBy(F.desc_nulls_last("turn"), F.desc_nulls_last("text"))
    last = messages.groupBy("conv_id").agg(F.max("last_ts").alias("last_ts"))
    # The rank alone in its projection lets Spark drop surplus rows before the shuffle.
    kept = messages.drop("last_ts").withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") <= 2 * max_pairs)
    return kept.join(last.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "turn", "role", "text", "last_ts")


def run_stream_conversations(spark: SparkSession, messages: DataFrame, run: str = "default", max_pairs: int = 10) -> str:
    """Add the arrived messages (``conv_id, turn, role, text, ts``) to the history of ``run``.

    Progress is kept in a checkpoint. A batch that is run again after a failure replaces
    what its first attempt wrote, so no message is lost or counted twice.
    """
    root = sink_root(spark, "conversations", run)
    arrived = messages.select("conv_id", "turn", "role", "text", F.col("ts").cast("timestamp").alias("last_ts"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _latest_turns(batch, max_pairs).write.mode("overwrite").parquet(f"{root}/history/{batch_version(batch_id)}")

    query = (arrived.writeStream.option("checkpointLocation", checkpoint_path(spark, "conversations", run))
             .foreachBatch(keep).trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def held_history(spark: SparkSession, root: str, max_pairs: int = 10) -> DataFrame:
    """The messages held at the newest message time seen; ``max_pairs`` may not exceed the stream's."""
    try:
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history/batch-*")
    except AnalysisException as error:  # no batch has arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA)
    clock = stored.agg(F.max("last_ts")).first()[0]
    history = _latest_turns(stored, max_pairs)
    return history if clock is None else history.where(F.col("last_ts") >= F.lit(clock - IDLE_LIMIT))
