"""Surrogate keys: number the rows of a table 1..n without a global sort.

A ``SERIAL`` column numbers rows in storage order. On Spark a global
``row_number`` would pull every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable. Here rows are
ordered by a 64-bit hash of their content, ties by the columns themselves. The
hash's leading bits cut that order into buckets; rows are numbered inside their
bucket, and each bucket adds the count of all earlier ones. A row's number is
its rank in the whole table however many buckets there are, so the bucket count
tunes speed and never touches the keys.

Rows must be distinct over the ordering columns. Then the numbers depend only
on the content: a rerun over the same input gives every row the same key on any
cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET, _HASH = "__key_bucket", "__key_hash"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, keys: Mapping[str, Column | None] | str,
                order_by: Sequence[str] | None = None, start: int = 1,
                buckets: int | None = None) -> DataFrame:
    """Add dense numbers ``start, start+1, ...`` as new columns.

    ``keys`` maps each new column to a condition: rows where it holds are
    numbered, other rows get NULL. ``None`` numbers every row. A bare string
    names one key that numbers every row. All numberings share one shuffle and
    one sort.
    """
    if isinstance(keys, str):
        keys = {keys: None}
    order_cols = list(order_by or df.columns)
    # Two buckets at least: inside each, signed order then agrees with the leading bits.
    bits = max(1, ((buckets or default_buckets(df)) - 1).bit_length())
    flags = {name: (F.lit(True) if cond is None else F.coalesce(cond, F.lit(False)))
             for name, cond in keys.items()}

    # One shuffle partition per bucket; the window below keeps this partitioning.
    bucketed = (df.withColumn(_HASH, F.xxhash64(*order_cols))
                  .withColumn(_BUCKET, F.shiftrightunsigned(_HASH, 64 - bits))
                  .repartition(2 ** bits, _BUCKET))
    for name, flag in flags.items():
        bucketed = bucketed.withColumn(f"__flag_{name}", flag.cast("long"))

    in_bucket = (Window.partitionBy(_BUCKET)
                 .orderBy(_HASH, *[F.col(c).asc_nulls_first() for c in order_cols])
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed
    for name in flags:
        local = local.withColumn(f"__local_{name}", F.sum(f"__flag_{name}").over(in_bucket))

    counts = bucketed.groupBy(_BUCKET).agg(
        *[F.sum(f"__flag_{name}").alias(f"__count_{name}") for name in flags])
    # The bucket table has one row per bucket, so one task can order it.
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET,
        *[F.coalesce(F.sum(f"__count_{name}").over(earlier), F.lit(0)).alias(f"__offset_{name}")
          for name in flags])

    # Every bucket with rows has an offset. A left join keeps Catalyst from
    # inferring a filter into only one of the two passes, so both passes share
    # the same shuffle of the input.
    numbered = local.join(F.broadcast(offsets), _BUCKET, "left")
    for name in flags:
        value = F.col(f"__offset_{name}") + F.col(f"__local_{name}") + F.lit(start - 1)
        numbered = numbered.withColumn(
            name, F.when(F.col(f"__flag_{name}") == 1, value.cast("long")))
    helper = [c for c in numbered.columns if c.startswith("__")]
    return numbered.drop(*helper)


def next_key(df: DataFrame, key: str) -> int:
    """First free key after the current maximum: ``coalesce(max(key), 0) + 1``.

    One scalar reaches the driver; the table itself stays distributed.
    """
    current = df.agg(F.max(key)).first()[0]
    return int(current or 0) + 1


def append_with_new_keys(target: DataFrame, rows: DataFrame, key: str,
                         order_by: Sequence[str] | None = None) -> DataFrame:
    """Number ``rows`` after the largest ``key`` of ``target``; returns the new rows."""
    start = next_key(target, key)
    return number_rows(rows, key, order_by=order_by, start=start)
