"""Table edits (INSERT, UPDATE, DELETE, ALTER) as pure DataFrame transforms.

Parquet tables are immutable, so every edit returns the next version of the
table; the caller stores it with ``sources.tables.replace_table``, which
writes a new folder and rebinds the table's name to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows aligned to the target's columns (missing ones NULL), ready to append."""
    missing = [f for f in target.schema.fields if f.name not in rows.columns]
    aligned = rows
    for f in missing:
        aligned = aligned.withColumn(f.name, F.lit(None).cast(f.dataType))
    return aligned.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The target with ``rows`` appended (``INSERT INTO ... SELECT``)."""
    return target.unionByName(insert_select(target, rows))


def update_where(df: DataFrame, assignments: Mapping[str, Column],
                 cond: Column | None = None) -> DataFrame:
    """Set columns on all rows, or on rows where ``cond`` is true (``UPDATE``)."""
    if cond is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay (``DELETE``)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def alter_column_type(df: DataFrame, col: str, data_type: DataType | str) -> DataFrame:
    """Change a column's type in place (``ALTER COLUMN ... TYPE``)."""
    return df.withColumn(col, F.col(col).cast(data_type))


def drop_rename_columns(df: DataFrame, drop: Sequence[str] = (),
                        rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop dead columns, then rename others."""
    out = df.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out
