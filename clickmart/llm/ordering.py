"""Number the rows of a table in a given order, without a sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sources.tables import stage

_ROW_BITS = 33  # Spark puts a row's number within its partition in the low bits of its id


def number_in_order(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the rank of each row, from 0, by the given columns with NULL first.

    Rows are dealt out by ranges of the order and sorted there; each range then adds the
    number of rows before it. Rows that are equal in all columns may lie in several ranges.
    ``df`` should be stored already, since sampling the ranges reads it once more.
    """
    spread = df.withColumn("__spread", F.monotonically_increasing_id())
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("__spread")]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stage(spread.repartitionByRange(ranges, *order).sortWithinPartitions(*order).drop("__spread")
                          .withColumn("__at", F.monotonically_increasing_id()), "ordered-rows")
    ordered = ordered.withColumn("__range", F.shiftright("__at", _ROW_BITS))
    # One row per range, so one task can add them up.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    own = F.col("__at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.join(F.broadcast(before), "__range")
                   .withColumn(name, F.col("__before") + own).drop("__range", "__at", "__before"))
