"""Commit logs: tables that several writers add batches to, each batch wholly or not at all.

A writer puts its rows in a folder of its own and then claims the batch's number. The claim is
a small folder that names the rows; moving it to ``commits/<number>`` succeeds for one writer
only, since file systems move a folder in one step and never merge it into one that exists. A
writer that comes second learns so, and nothing of its batch counts. Rows without a claim, such
as those of a run that stopped, are never read. Nothing is overwritten or deleted.

This needs a file system with such moves: HDFS, a local disk, or an object store with a real
folder tree.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.session import fresh_name
from clickmart.sources.files import file_system

_CLAIM = re.compile(r"commits/(\d+)/(rows-[0-9a-f]+)$")


def committed(spark: SparkSession, log_dir: str) -> dict[int, str]:
    """Batch number -> folder of its rows."""
    fs, path = file_system(spark, log_dir)
    names = [str(s.getPath().toString()) for s in (fs.globStatus(path(f"{log_dir}/commits/*/rows-*")) or [])]
    return {int(m.group(1)): f"{log_dir}/{m.group(2)}" for m in map(_CLAIM.search, names) if m}


def claim(spark: SparkSession, log_dir: str, batch_id: int, rows: str) -> bool:
    """Make the folder ``rows`` of the log its batch ``batch_id``, unless another one is."""
    fs, path = file_system(spark, log_dir)
    mine, place = f"{log_dir}/{fresh_name('claim')}", f"{log_dir}/commits/{batch_id:012d}"
    fs.mkdirs(path(f"{log_dir}/commits"))
    fs.create(path(f"{mine}/{rows}"), False).close()
    # Where the number is taken, the folder lands inside the other's or stays; it names no batch there.
    fs.rename(path(mine), path(place))
    return fs.exists(path(f"{place}/{rows}"))


def append(df: DataFrame, log_dir: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id``; False if that batch exists or another writer was first.

    The batch number is stored with the rows as ``batch``.
    """
    spark = df.sparkSession
    if batch_id in committed(spark, log_dir):
        return False
    rows = fresh_name("rows")
    df.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{log_dir}/{rows}")
    return claim(spark, log_dir, batch_id, rows)


def read(spark: SparkSession, log_dir: str, latest_only: bool = False, until: int | None = None,
         schema: StructType | None = None) -> DataFrame | None:
    """Rows of the committed batches: all, up to number ``until``, or only the latest."""
    batches = committed(spark, log_dir)
    ids = sorted(b for b in batches if until is None or b <= until)[-1 if latest_only else 0:]
    if not ids:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[batches[b] for b in ids])


def together(parts: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables as one, so that they are committed as one batch.

    Each table becomes a struct column, which is NULL on the rows of the others.
    """
    def widened(name, df):
        return df.select(*[F.struct(*df.columns).alias(name) if other == name else
                           F.lit(None).cast(table.schema).alias(other) for other, table in parts.items()])

    return reduce(DataFrame.unionByName, [widened(name, df) for name, df in parts.items()])
