"""The whole cleaning flow: five raw exports in, six validated clean tables out.

``normalize`` stores the clean model and merges analytics into it; ``validate_clean_model``
reports key violations without dropping rows or failing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators import quality
from clickmart.plans import cleaning
from clickmart.plans.stored_model import StoredModel, merge_deliveries
from clickmart.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from clickmart.sources.tables import store_once, table_path


def validate_clean_model(tables: dict[str, DataFrame]) -> DataFrame:
    """(kind, relation, violations) for every primary and foreign key of the model."""
    checks = []
    for table, key in PRIMARY_KEYS.items():
        checks.append(("primary", f"{table}.{key}",
                       quality.primary_key_violations(tables[table], key)))
    for child, child_key, parent, parent_key in FOREIGN_KEYS:
        found = quality.foreign_key_violations(tables[child], child_key, tables[parent],
                                               parent_key).select("violations")
        checks.append(("foreign", f"{child}.{child_key}->{parent}.{parent_key}", found))
    return quality.key_report(checks)


def store_hit_tables(clean_dir: str, all_sessions: DataFrame,
                     tables: Sequence[str] = ("transactions", "sessions", "actions")) -> None:
    """Build the clean tables that rest on single hits in ``clean_dir``, except those already there.

    They share the keyed hits and the sessions, which are steps stored there as well.
    """
    spark, path = all_sessions.sparkSession, partial(table_path, clean_dir)
    hits = lambda: store_once(spark, path("keyed_hits"), lambda: cleaning.keyed_hits(all_sessions))
    sessions = lambda: store_once(spark, path("sessions"), lambda: cleaning.sessions_from_hits(hits()))
    builds = {"transactions": lambda: cleaning.transactions_from_hits(hits()), "sessions": sessions,
              "actions": lambda: cleaning.actions_from_hits(hits(), sessions())}
    for name in tables:
        store_once(spark, path(name), builds[name])


def normalize(clean_dir: str, all_sessions: DataFrame, analytics: DataFrame, products: DataFrame,
              sales_by_sku: DataFrame, sales_report: DataFrame) -> StoredModel:
    """Turn the five raw exports into the six clean tables of ``clean_dir``, analytics merged in.

    Every table is a step that appears once it is complete, and the merge adds what is missing.
    So running this again after a stop completes the folder, and on a complete one changes nothing.
    """
    spark = all_sessions.sparkSession
    store_hit_tables(clean_dir, all_sessions)
    for name, build in {"visitors": lambda: cleaning.build_visitors(all_sessions),
                        "products": lambda: cleaning.build_products(products, all_sessions),
                        "sales": lambda: cleaning.build_sales(sales_by_sku, sales_report)}.items():
        store_once(spark, table_path(clean_dir, name), build)
    merge_deliveries(spark, clean_dir, all_sessions, analytics=analytics)
    return StoredModel(spark, clean_dir)


def model_summary(model: cleaning.CleanModel) -> DataFrame:
    """Rows and key violations per clean table."""
    counts = quality.count_each(model.tables())
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(n).alias("rows"))
        for n in model.tables()])).alias("e")).select("e.*")
    report = validate_clean_model(model.tables())
    owner = F.split(F.col("relation"), r"\.").getItem(0)
    per_table = report.groupBy(owner.alias("table_name")).agg(
        F.sum(F.when(F.col("kind") == "primary", F.col("violations"))).cast("long")
         .alias("key_violations"),
        F.sum(F.when(F.col("kind") == "foreign", F.col("violations"))).cast("long")
         .alias("reference_violations"))
    return rows.join(per_table, "table_name", "left").select(
        "table_name", "rows",
        F.coalesce("key_violations", F.lit(0)).cast("long").alias("key_violations"),
        F.coalesce("reference_violations", F.lit(0)).cast("long").alias("reference_violations"))


# Reference SQL (DuckDB dialect): key violations of the merged clean model,
# stated from the raw tables. Surrogate keys are unique and every session,
# action and transaction is built from rows that carry its parent, so those
# checks are zero by construction; the data-dependent ones are counted.
VALIDATE_CLEAN_MODEL_SQL = """WITH tx AS (
  SELECT productsku AS sku FROM (SELECT DISTINCT * FROM all_sessions)
  WHERE totaltransactionrevenue IS NOT NULL OR productrevenue IS NOT NULL)
SELECT 'primary' AS kind, 'visitors.fullvisitorid' AS relation, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'primary', 'sessions.sessionid', 0
UNION ALL SELECT 'primary', 'actions.actionid', 0
UNION ALL SELECT 'primary', 'transactions.transactionid', 0
UNION ALL SELECT 'primary', 'products.sku',
  count(*) FILTER (WHERE sku IS NULL OR sku IN (SELECT sku FROM products GROUP BY sku HAVING count(*) > 1))
  FROM products
UNION ALL SELECT 'primary', 'sales.sku',
  count(*) FILTER (WHERE productsku IS NULL OR productsku IN (
    SELECT productsku FROM sales_by_sku GROUP BY productsku HAVING count(*) > 1))
  FROM sales_by_sku
UNION ALL SELECT 'foreign', 'sessions.fullvisitorid->visitors.fullvisitorid', 0
UNION ALL SELECT 'foreign', 'sessions.transactionid->transactions.transactionid', 0
UNION ALL SELECT 'foreign', 'actions.sessionid->sessions.sessionid', 0
UNION ALL SELECT 'foreign', 'transactions.sku->products.sku',
  count(*) FILTER (WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL))
  FROM tx
UNION ALL SELECT 'foreign', 'transactions.sku->sales.sku',
  count(*) FILTER (WHERE sku IS NOT NULL AND sku NOT IN (
    SELECT productsku FROM sales_by_sku WHERE productsku IS NOT NULL))
  FROM tx
UNION ALL SELECT 'foreign', 'sales.sku->products.sku',
  count(*) FILTER (WHERE productsku IS NOT NULL AND productsku NOT IN (
    SELECT sku FROM products WHERE sku IS NOT NULL))
  FROM sales_by_sku"""
