"""Merge analytics into the stored clean model continuously, as it arrives.

A stream first drops rows that it has seen before: what a merge needs of them, purchase and
visit day, is the key of the stream's state. Most of the export repeats itself, so a batch
brings little to the merge, which is the same one that batch runs use
(``plans.stored_model``). Batch runs, streams and hit exports can therefore take turns on one
model, or work on it at once.

Progress lives in the stream checkpoint. A batch that is run again after a stop finds its rows
merged already. There is no watermark: a row that arrives days late is merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.plans import merge, model
from clickmart.plans.stored_model import StoredModel, merge_deliveries
from clickmart.session import use_rocksdb_state
from clickmart.sources.files import file_system
from clickmart.sources.schemas import ANALYTICS
from clickmart.sources.tables import stage


def start_merge_stream(analytics_stream: DataFrame, all_sessions: DataFrame, clean_dir: str,
                       checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of analytics rows into the model stored in ``clean_dir``.

    With ``available_now`` the query processes what has arrived and stops.
    """
    spark = analytics_stream.sparkSession

    def merge_batch(batch: DataFrame, _: int) -> None:
        merge_deliveries(spark, clean_dir, all_sessions, analytics=stage(batch, "arrived-analytics"))

    use_rocksdb_state(spark)
    new = analytics_stream.select(*model.ANALYTICS_PURCHASE_TUPLE, "date", "timeonsite").dropDuplicates()
    writer = new.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_analytics_stream(spark: SparkSession, source: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Analytics files as a stream, oldest first, with the declared schema.

    ``source`` is a folder that new files arrive in, or a single Parquet file.
    """
    reader = spark.readStream.schema(ANALYTICS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path(path)).isDirectory()


def appended_transactions(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The stored transactions that analytics brought, without their ids."""
    stored = StoredModel(spark, clean_dir)
    brought = stored.merged("merged_purchase").select("transactionid")
    return stored.current("transaction").join(brought, "transactionid", "left_semi").select(
        "visitid", "fullvisitorid", "totaltransactionrevenue", "productquantity", "productprice")


# Reference SQL (DuckDB dialect): once the whole table has streamed through,
# the appended transactions are exactly the batch merge's new transactions.
STREAM_MERGE_ANALYTICS_SQL = merge.ANALYTICS_NEW_TRANSACTIONS_SQL
