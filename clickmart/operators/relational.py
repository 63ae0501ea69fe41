"""Relational operators whose SQL meaning Spark does not give by default.

Most of the workload is plain ``select``/``filter``/``join``/``groupBy``; the
helpers here exist only where a naive Spark call would answer differently from
SQL (NULL handling in tuples, ``NOT IN``, ties in top-k) or would plan badly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_distinct_tuples(*cols: str | Column) -> Column:
    """Distinct tuples, counting tuples that contain NULLs (NULLs equal each other).

    Spark's ``count(DISTINCT a, b)`` skips any tuple with a NULL field; a struct
    is never NULL itself, so wrapping the fields counts every tuple.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(fields) == 1:
        # A lone column: NULL is one more distinct value.
        f = fields[0]
        return F.count_distinct(f) + F.coalesce(F.max(F.when(f.isNull(), 1).otherwise(0)),
                                                F.lit(0))
    return F.count_distinct(F.struct(*fields))


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             pairs: Sequence[tuple[str, str]]) -> Column:
    """Conjunction of ``<=>`` over column pairs: NULLs match each other."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def absent_from(rows: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose tuple of ``columns`` is not in ``known``; NULLs are equal."""
    known = known.select(*[F.col(c).alias(f"known_{c}") for c in columns])
    return rows.join(known, null_safe_join_condition(rows, known, [(c, f"known_{c}") for c in columns]),
                     "left_anti")


def anti_join_not_in(df: DataFrame, subquery: DataFrame, col: str, sub_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is ``NOT IN`` the subquery's column, SQL style.

    If the subquery holds a NULL nothing qualifies, and a NULL ``col`` never
    qualifies. The NULL test is one small aggregate; the anti-join itself is an
    ordinary hash or sort-merge join on non-NULL keys.
    """
    has_null = subquery.where(F.col(sub_col).isNull()).limit(1).count() > 0
    if has_null:
        return df.limit(0)
    keys = subquery.select(F.col(sub_col).alias("__key")).where("__key IS NOT NULL").distinct()
    return (df.where(F.col(col).isNotNull())
              .join(keys, F.col(col) == F.col("__key"), "left_anti"))


def top_per_group(df: DataFrame, by: Sequence[str], score: str,
                  rank_col: str = "rank", keep: int = 1) -> DataFrame:
    """Rows whose dense rank of ``score`` (descending) within ``by`` is at most ``keep``.

    Ties share a rank, so every tied row is kept. Spark prunes each group to
    its top ranks before the shuffle finishes (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*by).orderBy(F.col(score).desc())
    ranked = df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= keep)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Positional ``UNION``: rows of all inputs, each distinct row once."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out.distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional ``INTERSECT``: distinct rows present in both; NULLs match each other."""
    return a.intersect(b)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows under a total order (``ORDER BY ... LIMIT n``).

    Ordering first makes the preview repeatable; Spark plans this as a
    per-partition top-n followed by one small merge, not a full sort.
    """
    return df.orderBy(*order_by).limit(n)
