"""Profiling, reconciliation and key checks, generic over any table.

Each check returns a DataFrame of findings; only aggregates ever leave the
executors. Per-key work is always reduced to distinct keys or per-key counts
before a join, so a key that holds a large share of the rows is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _all_set(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_candidate_keys(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per candidate column set: row count, distinct tuples (NULLs included), uniqueness.

    One grouping-sets aggregate serves every candidate: a single scan, rows
    counted per tuple map-side, and ``grouping_id`` telling the sets apart.
    A NULL in a grouped column is a group of its own, so tuples with NULLs
    count. Summing the per-tuple counts of any one set gives the row count.
    """
    columns = sorted({c for cols in candidates.values() for c in cols})
    bit = {c: len(columns) - 1 - i for i, c in enumerate(columns)}
    ids = {label: sum(1 << bit[c] for c in columns if c not in cols)
           for label, cols in candidates.items()}
    per_tuple = df.groupingSets([list(cols) for cols in candidates.values()], *columns).agg(
        F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__set"))
    per_set = per_tuple.groupBy("__set").agg(F.count(F.lit(1)).alias("distinct_keys"),
                                             F.sum("__n").cast("long").alias("rows"))
    labels = df.sparkSession.createDataFrame(
        [(label, ids[label]) for label in candidates], "candidate string, __set long")
    joined = labels.join(per_set, "__set", "left")
    return joined.select(
        "candidate",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        (F.coalesce("distinct_keys", F.lit(0)) == F.coalesce("rows", F.lit(0))).alias("is_unique"))


def profile_nulls(df: DataFrame, table_name: str, placeholders: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, placeholder values and whether the column is empty.

    A single pass computes every counter; the one-row result is then turned
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isin(*placeholders)).alias(f"s__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"s__{f.name}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name.lower()).alias("column_name"),
                 F.col(f"n__{f.name}").alias("nulls"),
                 F.col(f"s__{f.name}").alias("sentinels"))
        for f in df.schema.fields])
    long = wide.select(F.col("__rows").alias("rows"), F.explode(entries).alias("e"))
    return long.select(F.lit(table_name).alias("table_name"), "e.column_name", "rows",
                       "e.nulls", "e.sentinels", (F.col("e.nulls") == F.col("rows")).alias("empty"))


def profile_redundant_columns(df: DataFrame, table_name: str,
                              pairs: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Per column pair: rows with both set, within tolerance, and only one set.

    All pairs of one table are counted in a single pass.
    """
    aggs, entries = [], []
    for i, (a, b, tol) in enumerate(pairs):
        ca, cb = F.col(a), F.col(b)
        both = ca.isNotNull() & cb.isNotNull()
        aggs += [F.count_if(both).alias(f"both_{i}"),
                 F.count_if(both & (F.abs(ca - cb) <= F.lit(tol))).alias(f"within_{i}"),
                 F.count_if(ca.isNotNull() & cb.isNull()).alias(f"only_a_{i}"),
                 F.count_if(ca.isNull() & cb.isNotNull()).alias(f"only_b_{i}")]
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.col(f"both_{i}").alias("both_set"),
                                F.col(f"within_{i}").alias("within_tolerance"),
                                F.col(f"only_a_{i}").alias("only_a"),
                                F.col(f"only_b_{i}").alias("only_b")))
    wide = df.agg(*aggs)
    return (wide.select(F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(table_name).alias("table_name"), "e.*"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "key_rows") -> DataFrame:
    """Every row whose key (no NULL part) occurs on two or more rows, with that count.

    The counts come from a map-side-combined aggregate; joining them back is a
    key equi-join that adaptive execution splits if one key is hot.
    """
    keyed = df.where(_all_set(keys))
    counts = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
                   .where(F.col(count_col) >= 2))
    return keyed.join(counts, list(keys)).select(*df.columns, count_col)


def count_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows ``find_duplicate_keys`` would return, from key counts alone."""
    counts = df.where(_all_set(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where("__n >= 2").agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"))


def find_dependency_violations(df: DataFrame, key: str, dependent: str) -> DataFrame:
    """Pairs (key, dependent) of keys that map to two or more non-NULL dependents.

    ``rows`` counts each pair's rows; ``dependents`` is the key's number of
    distinct dependents.
    """
    pairs = (df.where(F.col(key).isNotNull() & F.col(dependent).isNotNull())
               .groupBy(key, dependent).agg(F.count(F.lit(1)).alias("rows")))
    per_key = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("dependents")) \
        .where(F.col("dependents") >= 2)
    return pairs.join(per_key, key)


def find_orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 rows: Column | None = None) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with their child row counts.

    ``rows`` says how many rows each row of ``child`` stands for, if that is not one.
    """
    counts = (child.where(F.col(child_key).isNotNull())
                   .groupBy(child_key).agg(F.sum(F.lit(1) if rows is None else rows).cast("long").alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias("__parent")).where("__parent IS NOT NULL")
    return counts.join(parents, F.col(child_key) == F.col("__parent"), "left_anti")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(
        F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)), F.lit(0))
        .cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, child_key: str, parent: DataFrame,
                           parent_key: str, rows: Column | None = None) -> DataFrame:
    """One row: child rows (repeats included) whose non-NULL key is absent from
    the parent, and the number of distinct such keys. ``rows`` is as in ``find_orphans``."""
    orphans = find_orphans(child, child_key, parent, parent_key, rows)
    return orphans.agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("violations"),
        F.count(F.lit(1)).alias("missing_keys"))


def key_report(checks: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Union of labelled one-row check results into (kind, relation, ...)."""
    frames = [df.select(F.lit(kind).alias("kind"), F.lit(relation).alias("relation"), "*")
              for kind, relation, df in checks]
    return _union_all(frames)


def check_ranges(df: DataFrame, table_name: str,
                 checks: Sequence[tuple[str, Column, float, float]]) -> DataFrame:
    """Per (column, value, low, high): extremes, out-of-range counts and NULLs.

    All checks of one table are computed in a single pass.
    """
    aggs, entries = [], []
    for i, (name, value, low, high) in enumerate(checks):
        v = value.cast("double")
        aggs += [F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}"),
                 F.count_if(v < F.lit(low)).alias(f"below_{i}"),
                 F.count_if(v > F.lit(high)).alias(f"above_{i}"),
                 F.count_if(v.isNull()).alias(f"nulls_{i}")]
        entries.append(F.struct(F.lit(name).alias("column_name"),
                                F.col(f"min_{i}").alias("min_value"),
                                F.col(f"max_{i}").alias("max_value"),
                                F.col(f"below_{i}").alias("below"),
                                F.col(f"above_{i}").alias("above"),
                                F.col(f"nulls_{i}").alias("nulls")))
    wide = df.agg(*aggs)
    return (wide.select(F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(table_name).alias("table_name"), "e.*"))


def column_extremes_by_pair(df: DataFrame, table_name: str,
                            columns: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(pair, table_name, column_name, min_value, max_value) for each (pair, name, value),
    over non-NULL values, all from a single pass over ``df``."""
    aggs, entries = [], []
    for i, (pair, name, value) in enumerate(columns):
        v = value.cast("double")
        aggs += [F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
        entries.append(F.struct(F.lit(pair).alias("pair"), F.lit(table_name).alias("table_name"),
                                F.lit(name).alias("column_name"),
                                F.col(f"min_{i}").alias("min_value"),
                                F.col(f"max_{i}").alias("max_value")))
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_disagreement(a: DataFrame, b: DataFrame, keys: Sequence[str],
                        pairs: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Per column pair: keys compared across two tables, and keys whose value sets differ.

    Both sides become (key, column, value, side) rows in one union; NULL
    values are dropped, so NULL is never a difference. Grouping by (key,
    column, value) shows which side holds each value, and grouping by (key,
    column) whether both sides have values and whether any is one-sided. All
    steps are map-side-combined aggregates; no key's values are collected
    into one row.
    """
    def entries(df: DataFrame, side: int) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(p[0]).alias("column_name"),
                                 p[side].cast("string").alias("value")) for p in pairs])
        return (df.select(*keys, F.explode(arr).alias("e"))
                  .select(*keys, "e.column_name", "e.value", F.lit(side).alias("side"))
                  .where(F.col("value").isNotNull()))

    # Only keys present in both tables can be compared; filtering to them first
    # keeps the (usually much larger) unmatched part of either table out of
    # every later shuffle.
    shared = (a.select(*keys).dropna().distinct()
               .join(b.select(*keys).dropna().distinct(), list(keys)))
    both = (entries(a.join(shared, list(keys), "left_semi"), 1)
            .unionByName(entries(b.join(shared, list(keys), "left_semi"), 2)))
    per_value = both.groupBy(*keys, "column_name", "value").agg(
        F.max((F.col("side") == 1).cast("int")).alias("in_a"),
        F.max((F.col("side") == 2).cast("int")).alias("in_b"))
    per_key = per_value.groupBy(*keys, "column_name").agg(
        F.max("in_a").alias("has_a"), F.max("in_b").alias("has_b"),
        F.max((F.col("in_a") + F.col("in_b") == 1).cast("int")).alias("one_sided"))
    compared = (F.col("has_a") == 1) & (F.col("has_b") == 1)
    counted = per_key.groupBy("column_name").agg(
        F.count_if(compared).alias("keys_compared"),
        F.count_if(compared & (F.col("one_sided") == 1)).alias("keys_differing"))
    names = a.sparkSession.createDataFrame([(p[0],) for p in pairs], "column_name string")
    return (names.join(counted, "column_name", "left")
                 .select("column_name",
                         F.coalesce("keys_compared", F.lit(0)).cast("long").alias("keys_compared"),
                         F.coalesce("keys_differing", F.lit(0)).cast("long").alias("keys_differing")))


def check_join_fanout(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """How an inner join multiplies rows, computed from per-key counts.

    The join itself is never materialized: per-key counts of both sides are
    joined and their products summed.
    """
    lc = left.groupBy(F.col(left_key).alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    rc = (right.where(F.col(right_key).isNotNull())
               .groupBy(F.col(right_key).alias("__k")).agg(F.count(F.lit(1)).alias("__r")))
    joined = lc.join(rc, "__k", "left")
    return joined.agg(
        F.coalesce(F.sum("__l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(F.col("__l") * F.coalesce("__r", F.lit(0))), F.lit(0)).cast("long")
         .alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("__r").isNotNull(), F.col("__l"))),
                   F.lit(0)).cast("long").alias("matched_rows"),
        F.count_if(F.col("__k").isNotNull() & (F.col("__r") >= 2)).alias("multiplied_keys"),
    )


def count_each(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named DataFrame as its own column.

    The inputs are unioned as bare labels and counted in a single aggregate,
    so several counts land in one row without joining one-row results.
    """
    labels = [df.select(F.lit(name).alias("__label")) for name, df in named.items()]
    return _union_all(labels).agg(
        *[F.count_if(F.col("__label") == F.lit(name)).alias(name) for name in named])


def findings(df: DataFrame, check: str, subject: Column, metrics: Sequence[str]) -> DataFrame:
    """Long form of a check result: (check, subject, metric, value) per metric column."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics])
    return df.select(F.lit(check).alias("check"), subject.cast("string").alias("subject"),
                     F.explode(entries).alias("e")).select("check", "subject", "e.metric",
                                                           "e.value")
