"""Running per-day, per-channel activity and revenue over the analytics stream.

Re-sent rows must count once wherever they arrive, and no row may be dropped
for arriving late, so the stream deduplicates whole rows without a watermark
and aggregates the distinct rows per (date, channel). The deduplication
state holds one entry per distinct row; it is kept in the RocksDB state
store, which spills to local disk and is snapshotted to the checkpoint, so
it can outgrow executor memory. The aggregate itself has one small row per
(date, channel).

Each micro-batch appends the complete aggregate as a new increment (see
``sources.increments``); the result is the latest committed increment, so a
replayed batch after a restart never double counts and nothing is
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.money import micros_to_currency
from clickmart.plans import model
from clickmart.session import use_rocksdb_state
from clickmart.sources import increments
from clickmart.sources.schemas import MONEY


def channel_daily_totals(analytics: DataFrame) -> DataFrame:
    """Distinct rows, purchase rows and revenue per (date, channel); batch or stream."""
    distinct = analytics.dropDuplicates()
    return distinct.groupBy("date", "channelgrouping").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(model.is_analytics_purchase()).alias("purchase_rows"),
        F.sum(micros_to_currency("revenue")).cast(MONEY).alias("revenue"),
    )


def start_channel_revenue_stream(analytics_stream: DataFrame, result_dir: str,
                                 checkpoint_location: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Start maintaining the per-day, per-channel totals in the increment log ``result_dir``."""
    use_rocksdb_state(analytics_stream.sparkSession)
    totals = channel_daily_totals(analytics_stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        increments.append(batch, result_dir, batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest committed totals."""
    latest = increments.read(spark, result_dir, latest_only=True)
    if latest is None:
        return spark.createDataFrame([], _TOTALS)
    return latest.select("date", "channelgrouping", "rows", "purchase_rows", "revenue")


_TOTALS = ("date date, channelgrouping string, rows bigint, purchase_rows bigint, "
           "revenue decimal(18,2)")

# Reference SQL (DuckDB dialect) for the final totals over the whole table.
CHANNEL_DAILY_REVENUE_SQL = f"""SELECT date, channelgrouping, count(*) AS rows,
       count(*) FILTER (WHERE revenue IS NOT NULL OR units_sold IS NOT NULL) AS purchase_rows,
       CAST(sum({model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')}) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM analytics) GROUP BY date, channelgrouping"""
