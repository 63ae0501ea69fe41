"""Reading raw tables and writing result tables.

Tables are Parquet folders. Raw tables are read with their declared schema, so
Catalyst still prunes columns and pushes filters into the scan. Written tables
are replaced by writing a new folder, never by overwriting the folder a job is
reading from.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import fresh_name, work_dir
from clickmart.sources import increments
from clickmart.sources.files import file_system
from clickmart.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one clean-model table with its declared schema."""
    return spark.read.schema(CLEAN_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The five raw exports a cleaning run starts from (plus the export lines)."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Lazy accessor: ``raw_tables(spark, d).all_sessions`` scans that table."""
    return RawTables(spark, tables_dir)


def write_table(df: DataFrame, path: str) -> None:
    """Store a result as a new Parquet table (``CREATE TABLE AS``); an existing
    table at ``path`` is an error, never overwritten."""
    df.write.mode("errorifexists").parquet(path)


def store_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built first if it is not there.

    The folder appears in one move once it is complete. So a run that stopped half way is
    continued by running it again, and finished tables are not built twice.
    """
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path(path)):
        folder, name = os.path.split(path)
        whole = os.path.join(folder, fresh_name(f"unfinished-{name}"))
        build().write.parquet(whole)
        fs.rename(hadoop_path(whole), hadoop_path(path))
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, tables_dir: str) -> DataFrame:
    """Store the next version of table ``name``; readers get it from then on.

    The query may read the current version, since every version has a folder of its own. Of
    two writers that replace the same version, the second fails.
    """
    spark, log_dir = df.sparkSession, _versions(name, tables_dir)
    version = max(increments.committed(spark, log_dir), default=0) + 1
    if not increments.append(df, log_dir, version):
        raise RuntimeError(f"table {name} was replaced by another writer meanwhile")
    return latest_table(spark, name, tables_dir)


def latest_table(spark: SparkSession, name: str, tables_dir: str) -> DataFrame:
    """The last version of a table that ``replace_table`` stored, in any session."""
    stored = increments.read(spark, _versions(name, tables_dir), latest_only=True)
    if stored is None:
        raise FileNotFoundError(f"no version of table {name} in {tables_dir}")
    return stored.drop("batch")


def _versions(name: str, tables_dir: str) -> str:
    return os.path.join(tables_dir, f"{name}.versions")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Store an intermediate result once and continue from the stored copy.

    The table goes to a fresh folder under the session's shared checkpoint
    folder, which cuts the lineage (a lost executor re-reads the files instead
    of recomputing the plan) and gives later joins real sizes to plan with.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty raw or clean table with its declared schema (``CREATE TABLE``)."""
    schema = RAW_SCHEMAS.get(name) or CLEAN_SCHEMAS[name]
    return spark.createDataFrame([], schema)


def stored_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame reads, asked of the cluster's file system."""
    total = 0
    for name in df.inputFiles():
        fs, path = file_system(df.sparkSession, name)
        total += fs.getFileStatus(path(name)).getLen()
    return total
