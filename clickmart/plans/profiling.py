"""Profiling and reconciliation of the raw exports.

These jobs answer "can the raw data be trusted, and how do the two visit
sources relate?" before and after cleaning. They are configurations of the
generic checks in ``operators.quality`` for this shop's tables, and each
returns a small findings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.ids import is_damaged_id, normalize_visitor_id
from clickmart.functions.money import integer_text
from clickmart.functions.text import ALL_PLACEHOLDERS, delete_chars, slash_depth, strip_first_word, truncate
from clickmart.operators import quality
from clickmart.plans import model
from clickmart.sources.tables import stage

# Column sets that might key the hit table, labelled as they are reported.
HIT_KEY_CANDIDATES = {
    "fullvisitorid": ["fullvisitorid"],
    "visitid": ["visitid"],
    "fullvisitorid,visitid": ["fullvisitorid", "visitid"],
    "visitid,productsku": ["visitid", "productsku"],
    "visitid,productsku,time": ["visitid", "productsku", "time"],
}
# The intended key of a hit.
HIT_KEY = ["visitid", "productsku", "time"]
# Column pairs that may repeat each other: (table, a, b, tolerance).
REDUNDANT_PAIRS = (
    ("analytics", "visitid", "visitstarttime", 10),
    ("all_sessions", "transactionrevenue", "totaltransactionrevenue", 0),
    ("all_sessions", "productrevenue", "totaltransactionrevenue", 0),
)
# Length visitor ids are cut to when comparing sources.
ID_PREFIX_LENGTH = 10
# Allowed difference in days between the two sources' dates of one visit.
DATE_DRIFT_TOLERANCE = 0


def _currency(col: str):
    """Micros as exact currency units (not rounded)."""
    return F.col(col).try_cast("decimal(20,0)") / F.lit(1_000_000)


def normalize_visitor_ids(all_sessions: DataFrame) -> DataFrame:
    """Each distinct visitor id, whether it is damaged, and its plain-digit reading."""
    ids = all_sessions.select(F.col("fullvisitorid").alias("raw_id")).where(
        "raw_id IS NOT NULL").distinct()
    return ids.select("raw_id", normalize_visitor_id("raw_id").alias("normalized_id"),
                      is_damaged_id("raw_id").alias("damaged"))


def _source_profile(df: DataFrame, source: str, has_sku: bool) -> DataFrame:
    """Profile counts computed over per-distinct-row counts, in one pipeline."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    both = F.col("visitid").isNotNull() & F.col("fullvisitorid").isNotNull()
    skus = (F.count_distinct("productsku") if has_sku else F.lit(None)).cast("long")
    return per_row.agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fullvisitorid").alias("visitors"),
        F.count_distinct(F.when(both, F.struct("visitid", "fullvisitorid"))).alias("visits"),
        F.count_distinct("visitid").alias("visit_ids"),
        skus.alias("skus"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ).select(F.lit(source).alias("source"), "*")


def source_profile_counts(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Rows, distinct rows, visitors, visits, visit ids, SKUs and date span per source."""
    return _source_profile(all_sessions, "all_sessions", True).unionByName(
        _source_profile(analytics, "analytics", False))


def visits_per_visitor(analytics: DataFrame) -> DataFrame:
    """Distinct visits and rows per analytics visitor (crawlers stand out)."""
    return analytics.groupBy("fullvisitorid").agg(
        F.count_distinct("visitid").alias("visits"), F.count(F.lit(1)).alias("rows"))


def profile_candidate_keys(all_sessions: DataFrame) -> DataFrame:
    """Which column sets could key the hit table."""
    return quality.profile_candidate_keys(all_sessions, HIT_KEY_CANDIDATES)


def profile_nulls(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """NULLs and placeholder values per column of both visit sources."""
    return quality.profile_nulls(all_sessions, "all_sessions", ALL_PLACEHOLDERS).unionByName(
        quality.profile_nulls(analytics, "analytics", ALL_PLACEHOLDERS))


def profile_redundant_columns(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Whether a column merely repeats another, exactly or within a tolerance."""
    tables = {"all_sessions": all_sessions, "analytics": analytics}
    frames = []
    for name, df in tables.items():
        pairs = [(a, b, tol) for t, a, b, tol in REDUNDANT_PAIRS if t == name]
        if pairs:
            frames.append(quality.profile_redundant_columns(df, name, pairs))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def find_duplicate_keys(all_sessions: DataFrame) -> DataFrame:
    """Every hit whose (visit, SKU, time) key occurs on more than one row."""
    return quality.find_duplicate_keys(all_sessions, HIT_KEY)


def visits_with_several_visitors(all_sessions: DataFrame) -> DataFrame:
    """Visit ids carrying two or more visitor ids, with each pair's row count."""
    found = quality.find_dependency_violations(all_sessions, "visitid", "fullvisitorid")
    return found.select("visitid", "fullvisitorid", "rows",
                        F.col("dependents").alias("visitors"))


def visitor_overlap(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Visitors and visits shared by the two sources, each side deduplicated first."""
    hv = model.known_visitors(all_sessions)
    av = analytics.select("fullvisitorid").where("fullvisitorid IS NOT NULL").distinct()
    hits_visits = model.known_visits(all_sessions)
    analytics_visits = model.known_visits(analytics)
    return quality.count_each({
        "hits_visitors": hv,
        "analytics_visitors": av,
        "shared_visitors": hv.join(av, "fullvisitorid"),
        "all_visitors": hv.unionByName(av).distinct(),
        "shared_visits": hits_visits.join(analytics_visits, model.VISIT),
    })


def _shared_columns() -> tuple:
    """Shared columns of the two sources: (name, analytics value, hit-table value)."""
    return (
        ("date", F.col("date"), F.col("date")),
        ("channelgrouping", F.col("channelgrouping"), F.col("channelgrouping")),
        ("pageviews", F.col("pageviews"), F.col("pageviews")),
        ("timeonsite", integer_text("timeonsite"), F.col("timeonsite")),
        ("units_sold", integer_text("units_sold"), F.col("productquantity")),
        ("unit_price", F.col("unit_price").cast("decimal(20,0)"), F.col("productprice")),
    )


def column_disagreement(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per shared column: visits compared across sources and visits that disagree."""
    return quality.column_disagreement(analytics, all_sessions, model.VISIT, _shared_columns())


def sales_row_agreement(sales_report: DataFrame, products: DataFrame) -> DataFrame:
    """How far the sales report's product details agree with the catalogue."""
    detail = ["name", "stocklevel", "restockingleadtime", "sentimentscore", "sentimentmagnitude"]
    cat = products.select(F.col("sku").alias("__sku"), *[F.col(c).alias(f"__p_{c}") for c in detail])
    joined = sales_report.join(cat, F.col("productsku") == F.col("__sku"), "left")
    matched = F.col("__sku").isNotNull()
    same = F.lit(True)
    for c in detail:
        same = same & F.col(c).eqNullSafe(F.col(f"__p_{c}"))
    return joined.agg(
        F.count_distinct(F.when(matched, F.col("productsku"))).alias("shared_skus"),
        F.count_distinct(F.when(matched & same, F.col("productsku"))).alias("identical_rows"),
        F.count_distinct(F.when(~matched, F.col("productsku"))).alias("report_only_skus"),
    )


def orphan_skus(all_sessions: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs seen in hits that the catalogue lacks, with their hit rows."""
    return quality.find_orphans(all_sessions, "productsku", products, "sku").withColumnRenamed(
        "child_rows", "hit_rows")


def match_orphans_by_name(all_sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan SKUs, their brand-stripped hit names, and catalogue names those match."""
    orphans = orphan_skus(all_sessions, products).select("productsku")
    names = (all_sessions.join(orphans, "productsku", "left_semi")
             .select(strip_first_word("v2productname").alias("stripped"))
             .where("stripped IS NOT NULL").distinct())
    catalogue_names = products.select(F.col("name").alias("stripped")).where(
        "stripped IS NOT NULL").distinct()
    return quality.count_each({
        "orphan_skus": orphans,
        "stripped_names": names,
        "matched_names": names.join(catalogue_names, "stripped", "left_semi"),
        "matched_catalogue_skus": products.join(
            names, products["name"] == names["stripped"], "left_semi").select("sku").distinct(),
    })


def check_raw_keys(products: DataFrame, sales_by_sku: DataFrame, sales_report: DataFrame,
                   all_sessions: DataFrame, hit_rows: Column | None = None) -> DataFrame:
    """Declared keys of the raw catalogue and sales tables and their references.

    ``hit_rows`` says how many hits a row of ``all_sessions`` stands for, if they are grouped.
    """
    def primary(df: DataFrame, key: str) -> DataFrame:
        return quality.primary_key_violations(df, key).withColumn("missing_keys", F.lit(0).cast("long"))

    return quality.key_report([
        ("primary", "products.sku", primary(products, "sku")),
        ("primary", "sales_by_sku.productsku", primary(sales_by_sku, "productsku")),
        ("primary", "sales_report.productsku", primary(sales_report, "productsku")),
        ("foreign", "sales_by_sku.productsku->products.sku",
         quality.foreign_key_violations(sales_by_sku, "productsku", products, "sku")),
        ("foreign", "sales_report.productsku->sales_by_sku.productsku",
         quality.foreign_key_violations(sales_report, "productsku", sales_by_sku, "productsku")),
        ("foreign", "all_sessions.productsku->products.sku",
         quality.foreign_key_violations(all_sessions, "productsku", products, "sku", hit_rows)),
    ])


def id_prefix_overlap(all_sessions: DataFrame, analytics: DataFrame,
                      n: int = ID_PREFIX_LENGTH) -> DataFrame:
    """Distinct visitor-id prefixes (dots removed, cut to n) per source and shared."""
    def prefixes(df: DataFrame) -> DataFrame:
        return (df.where("fullvisitorid IS NOT NULL")
                  .select(truncate(delete_chars("fullvisitorid", "."), n).alias("prefix"))
                  .distinct())

    hp, ap = prefixes(all_sessions), prefixes(analytics)
    counts = quality.count_each({
        "hits_prefixes": hp,
        "analytics_prefixes": ap,
        "shared_prefixes": hp.join(ap, "prefix"),
    })
    return counts.select(F.lit(n).cast("int").alias("prefix_length"), "*")


def check_ranges(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Extremes and out-of-range counts of numeric columns against plausible bounds."""
    return quality.check_ranges(all_sessions, "all_sessions", [
        ("productprice", _currency("productprice"), 0, 1000),
        ("productquantity", F.col("productquantity"), 1, 1000),
        ("pageviews", F.col("pageviews"), 1, 500),
        ("timeonsite", F.col("timeonsite"), 0, 86400),
    ]).unionByName(quality.check_ranges(analytics, "analytics", [
        ("unit_price", _currency("unit_price"), 0, 1000),
        ("units_sold", integer_text("units_sold"), 1, 1000),
    ]))


def _range_pairs() -> tuple:
    """Like-named columns of the two sources: analytics name and value, hit-table name and value."""
    return (
        ("unit_price", _currency("unit_price"), "productprice", _currency("productprice")),
        ("units_sold", integer_text("units_sold"), "productquantity", F.col("productquantity")),
        ("revenue", _currency("revenue"), "totaltransactionrevenue",
         _currency("totaltransactionrevenue")),
        ("visitid", F.col("visitid"), "visitid", F.col("visitid")),
    )


def compare_ranges(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Extremes of like-named columns of both sources side by side (one pass per table)."""
    pairs = _range_pairs()
    analytics_side = quality.column_extremes_by_pair(
        analytics, "analytics", [(f"{a}/{h}", a, av) for a, av, h, _ in pairs])
    hits_side = quality.column_extremes_by_pair(
        all_sessions, "all_sessions", [(f"{a}/{h}", h, hv) for a, _, h, hv in pairs])
    return analytics_side.unionByName(hits_side)


def check_date_drift(all_sessions: DataFrame, analytics: DataFrame,
                     tolerance: int = DATE_DRIFT_TOLERANCE) -> DataFrame:
    """Visits whose date differs between the sources by more than ``tolerance`` days."""
    hd = (all_sessions.select(*model.VISIT, F.col("date").alias("hits_date"))
          .where("visitid IS NOT NULL AND fullvisitorid IS NOT NULL AND hits_date IS NOT NULL")
          .distinct())
    ad = (analytics.select(*model.VISIT, F.col("date").alias("analytics_date"))
          .where("visitid IS NOT NULL AND fullvisitorid IS NOT NULL AND analytics_date IS NOT NULL")
          .distinct())
    days = F.datediff("analytics_date", "hits_date")
    return (hd.join(ad, model.VISIT)
            .where(F.abs(days) > F.lit(tolerance))
            .select(*model.VISIT, "hits_date", "analytics_date", days.cast("int").alias("days")))


def check_join_fanout(products: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """How joining the catalogue to the hits' category paths multiplies rows."""
    pairs = (all_sessions.select("productsku", "v2productcategory")
             .where("productsku IS NOT NULL AND v2productcategory IS NOT NULL").distinct())
    return quality.check_join_fanout(products, "sku", pairs, "productsku")


def audit_category_choice(products: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Each catalogue SKU's raw category paths beside the chosen one."""
    catalogue = products.select(F.col("sku").alias("productsku")).where("productsku IS NOT NULL")
    paths = (all_sessions.select("productsku", "v2productcategory")
             .where("productsku IS NOT NULL AND v2productcategory IS NOT NULL").distinct()
             .join(catalogue, "productsku", "left_semi"))
    chosen = model.chosen_category_paths(all_sessions).select(
        "productsku", F.col("path").alias("v2productcategory"), F.lit(True).alias("is_chosen"))
    audited = paths.join(chosen, ["productsku", "v2productcategory"], "left")
    return audited.select(
        F.col("productsku").alias("sku"), "v2productcategory",
        slash_depth("v2productcategory").alias("depth"),
        F.length("v2productcategory").cast("int").alias("chars"),
        F.coalesce("is_chosen", F.lit(False)).alias("chosen"))


def data_quality_report(all_sessions: DataFrame, analytics: DataFrame, products: DataFrame,
                        sales_by_sku: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Every profiling and reconciliation check as one long findings table.

    Columns: check, subject, metric, value. Subjects name the column, key,
    pair or table a finding is about.

    Checks that only ask which visits, visitors or products occur share three stored
    summaries (visits of each source, and products as the hits show them), so the visit
    tables are not read again for each of them.
    """
    visit = [*model.VISIT, "date"]
    hit_visits = stage(all_sessions.select(*visit).distinct(), "visits-of-hits")
    analytics_visits = stage(analytics.select(*visit).distinct(), "visits-of-logs")
    hit_products = stage(all_sessions.groupBy("productsku", "v2productname", "v2productcategory").agg(
        F.count(F.lit(1)).alias("hit_rows")), "products-of-hits")
    f = quality.findings
    parts = [
        f(source_profile_counts(all_sessions, analytics), "source_profile", F.col("source"),
          ["rows", "distinct_rows", "visitors", "visits", "visit_ids", "skus"]),
        f(profile_nulls(all_sessions, analytics), "nulls",
          F.concat_ws(".", "table_name", "column_name"), ["nulls", "sentinels"]),
        f(profile_candidate_keys(all_sessions), "candidate_key", F.col("candidate"),
          ["rows", "distinct_keys"]),
        f(profile_redundant_columns(all_sessions, analytics), "redundant_columns",
          F.concat_ws(".", "table_name", F.concat_ws("~", "column_a", "column_b")),
          ["both_set", "within_tolerance", "only_a", "only_b"]),
        f(quality.count_duplicate_key_rows(all_sessions, HIT_KEY),
          "duplicate_hit_keys", F.lit("all_sessions"), ["rows"]),
        f(visits_with_several_visitors(hit_visits).agg(
            F.count_distinct("visitid").alias("visit_ids")),
          "visits_with_several_visitors", F.lit("all_sessions"), ["visit_ids"]),
        f(visitor_overlap(hit_visits, analytics_visits), "visitor_overlap", F.lit("sources"),
          ["hits_visitors", "analytics_visitors", "shared_visitors", "all_visitors",
           "shared_visits"]),
        f(column_disagreement(all_sessions, analytics), "column_disagreement",
          F.col("column_name"), ["keys_compared", "keys_differing"]),
        f(check_date_drift(hit_visits, analytics_visits).agg(F.count(F.lit(1)).alias("rows")),
          "date_drift", F.lit("visits"), ["rows"]),
        f(check_raw_keys(products, sales_by_sku, sales_report, hit_products, F.col("hit_rows")), "raw_keys",
          F.concat_ws(":", "kind", "relation"), ["violations", "missing_keys"]),
        f(sales_row_agreement(sales_report, products), "sales_row_agreement",
          F.lit("sales_report"), ["shared_skus", "identical_rows", "report_only_skus"]),
        f(match_orphans_by_name(hit_products, products), "orphan_skus", F.lit("all_sessions"),
          ["orphan_skus", "stripped_names", "matched_names", "matched_catalogue_skus"]),
        f(check_ranges(all_sessions, analytics), "ranges",
          F.concat_ws(".", "table_name", "column_name"),
          ["min_value", "max_value", "below", "above", "nulls"]),
        f(id_prefix_overlap(hit_visits, analytics_visits), "id_prefix_overlap",
          F.col("prefix_length"), ["hits_prefixes", "analytics_prefixes", "shared_prefixes"]),
        f(check_join_fanout(products, hit_products), "category_join_fanout", F.lit("products"),
          ["left_rows", "joined_rows", "matched_rows", "multiplied_keys"]),
        f(normalize_visitor_ids(hit_visits).agg(
            F.count_if("damaged").alias("damaged_ids"),
            F.count_if(F.col("damaged") & F.col("normalized_id").isNull()).alias("unreadable_ids")),
          "visitor_ids", F.lit("all_sessions"), ["damaged_ids", "unreadable_ids"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the checks above, restated literally.

NORMALIZE_VISITOR_IDS_SQL = r"""WITH ids AS (SELECT DISTINCT fullvisitorid AS raw_id FROM all_sessions
             WHERE fullvisitorid IS NOT NULL),
parts AS (
  SELECT raw_id, regexp_full_match(raw_id, '[0-9]+') AS digits_only,
         regexp_full_match(raw_id, '([0-9]+)(\.([0-9]*))?[eE][+-]?([0-9]+)') AS exp_form,
         regexp_extract(raw_id, '^([0-9]+)', 1) AS whole,
         regexp_extract(raw_id, '^[0-9]+\.([0-9]*)[eE]', 1) AS frac,
         TRY_CAST(regexp_extract(raw_id, '[eE]([+-]?[0-9]+)$', 1) AS INTEGER) AS e
  FROM ids),
shifted AS (
  SELECT *, whole || frac || repeat('0', greatest(e - length(frac), 0)) AS padded,
         length(whole) + e AS keep FROM parts)
SELECT raw_id,
       CASE WHEN digits_only THEN raw_id
            WHEN exp_form AND e IS NOT NULL
                 AND regexp_full_match(CASE WHEN keep > 0 THEN substr(padded, keep + 1)
                                            ELSE padded END, '0*')
            THEN coalesce(nullif(ltrim(CASE WHEN keep > 0 THEN substr(padded, 1, keep)
                                            ELSE '' END, '0'), ''), '0') END AS normalized_id,
       NOT digits_only AS damaged
FROM shifted"""

SOURCE_PROFILE_COUNTS_SQL = """SELECT 'all_sessions' AS source, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM all_sessions)) AS distinct_rows,
  count(DISTINCT fullvisitorid) AS visitors,
  (SELECT count(*) FROM (SELECT DISTINCT visitid, fullvisitorid FROM all_sessions
                         WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL)) AS visits,
  count(DISTINCT visitid) AS visit_ids, count(DISTINCT productsku) AS skus,
  min(date) AS min_date, max(date) AS max_date
FROM all_sessions
UNION ALL
SELECT 'analytics', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM analytics)),
  count(DISTINCT fullvisitorid),
  (SELECT count(*) FROM (SELECT DISTINCT visitid, fullvisitorid FROM analytics
                         WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL)),
  count(DISTINCT visitid), CAST(NULL AS BIGINT), min(date), max(date)
FROM analytics"""

VISITS_PER_VISITOR_SQL = """SELECT fullvisitorid, count(DISTINCT visitid) AS visits, count(*) AS rows
FROM analytics GROUP BY fullvisitorid"""

PROFILE_CANDIDATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS candidate, (SELECT count(*) FROM all_sessions) AS rows, "
    f"count(*) AS distinct_keys, count(*) = (SELECT count(*) FROM all_sessions) AS is_unique "
    f"FROM (SELECT DISTINCT {', '.join(cols)} FROM all_sessions)"
    for label, cols in HIT_KEY_CANDIDATES.items())


def _profile_nulls_sql(table: str, schema) -> str:
    from pyspark.sql import types as T

    placeholders = ", ".join(f"'{p}'" for p in ALL_PLACEHOLDERS)
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            sentinels = f"count(*) FILTER (WHERE {f.name} IN ({placeholders}))"
        else:
            sentinels = "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {sentinels} AS sentinels, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) = count(*) AS empty FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _raw_schema(name: str):
    from clickmart.sources.schemas import RAW_SCHEMAS

    return RAW_SCHEMAS[name]


PROFILE_NULLS_SQL = (_profile_nulls_sql("all_sessions", _raw_schema("all_sessions"))
                     + "\nUNION ALL\n" + _profile_nulls_sql("analytics", _raw_schema("analytics")))

PROFILE_REDUNDANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS both_set, "
    f"count(*) FILTER (WHERE abs({a} - {b}) <= {tol}) AS within_tolerance, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NULL) AS only_a, "
    f"count(*) FILTER (WHERE {a} IS NULL AND {b} IS NOT NULL) AS only_b FROM {t}"
    for t, a, b, tol in REDUNDANT_PAIRS)

FIND_DUPLICATE_KEYS_SQL = """SELECT a.*, k.key_rows FROM all_sessions a
JOIN (SELECT visitid, productsku, time, count(*) AS key_rows FROM all_sessions
      WHERE visitid IS NOT NULL AND productsku IS NOT NULL AND time IS NOT NULL
      GROUP BY visitid, productsku, time HAVING count(*) >= 2) k
  ON a.visitid = k.visitid AND a.productsku = k.productsku AND a.time = k.time"""

VISITS_WITH_SEVERAL_VISITORS_SQL = """WITH suspect AS (
  SELECT visitid, count(DISTINCT fullvisitorid) AS visitors FROM all_sessions
  WHERE visitid IS NOT NULL GROUP BY visitid HAVING count(DISTINCT fullvisitorid) >= 2)
SELECT a.visitid, a.fullvisitorid, count(*) AS rows, s.visitors
FROM all_sessions a JOIN suspect s ON s.visitid = a.visitid
WHERE a.fullvisitorid IS NOT NULL
GROUP BY a.visitid, a.fullvisitorid, s.visitors"""

VISITOR_OVERLAP_SQL = """WITH h AS (SELECT DISTINCT fullvisitorid FROM all_sessions WHERE fullvisitorid IS NOT NULL),
a AS (SELECT DISTINCT fullvisitorid FROM analytics WHERE fullvisitorid IS NOT NULL),
hv AS (SELECT DISTINCT visitid, fullvisitorid FROM all_sessions
       WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL),
av AS (SELECT DISTINCT visitid, fullvisitorid FROM analytics
       WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL)
SELECT (SELECT count(*) FROM h) AS hits_visitors, (SELECT count(*) FROM a) AS analytics_visitors,
       (SELECT count(*) FROM h WHERE fullvisitorid IN (SELECT fullvisitorid FROM a)) AS shared_visitors,
       (SELECT count(*) FROM (SELECT fullvisitorid FROM h UNION SELECT fullvisitorid FROM a)) AS all_visitors,
       (SELECT count(*) FROM hv JOIN av USING (visitid, fullvisitorid)) AS shared_visits"""


def _column_disagreement_sql() -> str:
    pairs = [("date", "date", "date"), ("channelgrouping", "channelgrouping", "channelgrouping"),
             ("pageviews", "pageviews", "pageviews"),
             ("timeonsite", "TRY_CAST(timeonsite AS INTEGER)", "timeonsite"),
             ("units_sold", "TRY_CAST(units_sold AS INTEGER)", "productquantity"),
             ("unit_price", "CAST(unit_price AS DECIMAL(20,0))", "productprice")]
    parts = []
    for name, a_expr, h_expr in pairs:
        parts.append(f"""SELECT '{name}' AS column_name,
  count(*) FILTER (WHERE na > 0 AND nh > 0) AS keys_compared,
  count(*) FILTER (WHERE na > 0 AND nh > 0 AND (na <> nh OR na <> nboth)) AS keys_differing
FROM (
  SELECT v.visitid, v.fullvisitorid,
    (SELECT count(DISTINCT {a_expr}) FROM analytics x
      WHERE x.visitid = v.visitid AND x.fullvisitorid = v.fullvisitorid) AS na,
    (SELECT count(DISTINCT {h_expr}) FROM all_sessions y
      WHERE y.visitid = v.visitid AND y.fullvisitorid = v.fullvisitorid) AS nh,
    (SELECT count(*) FROM (
       SELECT DISTINCT {a_expr} AS val FROM analytics x
        WHERE x.visitid = v.visitid AND x.fullvisitorid = v.fullvisitorid AND {a_expr} IS NOT NULL
       INTERSECT
       SELECT DISTINCT {h_expr} FROM all_sessions y
        WHERE y.visitid = v.visitid AND y.fullvisitorid = v.fullvisitorid AND {h_expr} IS NOT NULL)
    ) AS nboth
  FROM (SELECT DISTINCT visitid, fullvisitorid FROM all_sessions
        WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL
        INTERSECT
        SELECT DISTINCT visitid, fullvisitorid FROM analytics
        WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL) v)""")
    return "\nUNION ALL\n".join(parts)


COLUMN_DISAGREEMENT_SQL = _column_disagreement_sql()

SALES_ROW_AGREEMENT_SQL = """SELECT
  count(DISTINCT r.productsku) FILTER (WHERE p.sku IS NOT NULL) AS shared_skus,
  count(DISTINCT r.productsku) FILTER (WHERE p.sku IS NOT NULL
     AND r.name IS NOT DISTINCT FROM p.name AND r.stocklevel IS NOT DISTINCT FROM p.stocklevel
     AND r.restockingleadtime IS NOT DISTINCT FROM p.restockingleadtime
     AND r.sentimentscore IS NOT DISTINCT FROM p.sentimentscore
     AND r.sentimentmagnitude IS NOT DISTINCT FROM p.sentimentmagnitude) AS identical_rows,
  count(DISTINCT r.productsku) FILTER (WHERE p.sku IS NULL) AS report_only_skus
FROM sales_report r LEFT JOIN products p ON p.sku = r.productsku"""

ORPHAN_SKUS_SQL = """SELECT productsku, count(*) AS hit_rows FROM all_sessions
WHERE productsku IS NOT NULL AND productsku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
GROUP BY productsku"""

MATCH_ORPHANS_BY_NAME_SQL = r"""WITH orphans AS (
  SELECT DISTINCT productsku FROM all_sessions
  WHERE productsku IS NOT NULL AND productsku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)),
names AS (
  SELECT DISTINCT regexp_replace(v2productname, '^(\s*)\S+', '\1') AS stripped FROM all_sessions
  WHERE productsku IN (SELECT productsku FROM orphans) AND v2productname IS NOT NULL)
SELECT (SELECT count(*) FROM orphans) AS orphan_skus,
       (SELECT count(*) FROM names) AS stripped_names,
       (SELECT count(*) FROM names WHERE stripped IN (SELECT name FROM products)) AS matched_names,
       (SELECT count(DISTINCT sku) FROM products WHERE name IN (SELECT stripped FROM names))
         AS matched_catalogue_skus"""


def _key_checks_sql() -> str:
    primary = [("products", "sku"), ("sales_by_sku", "productsku"), ("sales_report", "productsku")]
    foreign = [("sales_by_sku", "productsku", "products", "sku"),
               ("sales_report", "productsku", "sales_by_sku", "productsku"),
               ("all_sessions", "productsku", "products", "sku")]
    parts = [f"""SELECT 'primary' AS kind, '{t}.{k}' AS relation,
  CAST(count(*) FILTER (WHERE {k} IS NULL OR {k} IN (
    SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS violations,
  CAST(0 AS BIGINT) AS missing_keys FROM {t}""" for t, k in primary]
    parts += [f"""SELECT 'foreign', '{c}.{ck}->{p}.{pk}',
  count(*) FILTER (WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)),
  count(DISTINCT {ck}) FILTER (WHERE {ck} IS NOT NULL
                               AND {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))
FROM {c}""" for c, ck, p, pk in foreign]
    return "\nUNION ALL\n".join(parts)


CHECK_RAW_KEYS_SQL = _key_checks_sql()

ID_PREFIX_OVERLAP_SQL = f"""WITH h AS (SELECT DISTINCT substr(replace(fullvisitorid, '.', ''), 1, {ID_PREFIX_LENGTH}) AS p
           FROM all_sessions WHERE fullvisitorid IS NOT NULL),
a AS (SELECT DISTINCT substr(replace(fullvisitorid, '.', ''), 1, {ID_PREFIX_LENGTH}) AS p
      FROM analytics WHERE fullvisitorid IS NOT NULL)
SELECT CAST({ID_PREFIX_LENGTH} AS INTEGER) AS prefix_length, (SELECT count(*) FROM h) AS hits_prefixes,
       (SELECT count(*) FROM a) AS analytics_prefixes,
       (SELECT count(*) FROM h WHERE p IN (SELECT p FROM a)) AS shared_prefixes"""


def _range_sql(table: str, column: str, value: str, low: float, high: float) -> str:
    v = f"CAST({value} AS DOUBLE)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, min({v}) AS min_value, "
            f"max({v}) AS max_value, count(*) FILTER (WHERE {v} < {low}) AS below, "
            f"count(*) FILTER (WHERE {v} > {high}) AS above, "
            f"count(*) FILTER (WHERE {value} IS NULL) AS nulls FROM {table}")


_MONEY_EXACT = "CAST({} AS DECIMAL(38,6)) / 1000000".format
_MONEY_DOUBLE = "(CAST({} AS DOUBLE) / 1000000.0)".format

CHECK_RANGES_SQL = "\nUNION ALL\n".join([
    _range_sql("all_sessions", "productprice", _MONEY_DOUBLE("productprice"), 0, 1000),
    _range_sql("all_sessions", "productquantity", "productquantity", 1, 1000),
    _range_sql("all_sessions", "pageviews", "pageviews", 1, 500),
    _range_sql("all_sessions", "timeonsite", "timeonsite", 0, 86400),
    _range_sql("analytics", "unit_price", _MONEY_DOUBLE("unit_price"), 0, 1000),
    _range_sql("analytics", "units_sold", "TRY_CAST(units_sold AS INTEGER)", 1, 1000),
])


def _extremes_sql(pair: str, table: str, column: str, value: str) -> str:
    v = f"CAST({value} AS DOUBLE)"
    return (f"SELECT '{pair}' AS pair, '{table}' AS table_name, '{column}' AS column_name, "
            f"min({v}) AS min_value, max({v}) AS max_value FROM {table}")


COMPARE_RANGES_SQL = "\nUNION ALL\n".join([
    _extremes_sql("unit_price/productprice", "analytics", "unit_price", _MONEY_DOUBLE("unit_price")),
    _extremes_sql("unit_price/productprice", "all_sessions", "productprice",
                  _MONEY_DOUBLE("productprice")),
    _extremes_sql("units_sold/productquantity", "analytics", "units_sold",
                  "TRY_CAST(units_sold AS INTEGER)"),
    _extremes_sql("units_sold/productquantity", "all_sessions", "productquantity",
                  "productquantity"),
    _extremes_sql("revenue/totaltransactionrevenue", "analytics", "revenue",
                  _MONEY_DOUBLE("TRY_CAST(revenue AS DECIMAL(20,0))")),
    _extremes_sql("revenue/totaltransactionrevenue", "all_sessions", "totaltransactionrevenue",
                  _MONEY_DOUBLE("totaltransactionrevenue")),
    _extremes_sql("visitid/visitid", "analytics", "visitid", "visitid"),
    _extremes_sql("visitid/visitid", "all_sessions", "visitid", "visitid"),
])

CHECK_DATE_DRIFT_SQL = f"""SELECT DISTINCT h.visitid, h.fullvisitorid, h.date AS hits_date,
       a.date AS analytics_date, CAST(a.date - h.date AS INTEGER) AS days
FROM all_sessions h JOIN analytics a ON a.visitid = h.visitid AND a.fullvisitorid = h.fullvisitorid
WHERE h.date IS NOT NULL AND a.date IS NOT NULL AND abs(a.date - h.date) > {DATE_DRIFT_TOLERANCE}"""

CHECK_JOIN_FANOUT_SQL = """WITH pairs AS (
  SELECT DISTINCT productsku, v2productcategory FROM all_sessions
  WHERE productsku IS NOT NULL AND v2productcategory IS NOT NULL),
per_sku AS (SELECT productsku, count(*) AS n FROM pairs GROUP BY productsku)
SELECT (SELECT count(*) FROM products) AS left_rows,
       (SELECT count(*) FROM products p JOIN pairs q ON q.productsku = p.sku) AS joined_rows,
       (SELECT count(*) FROM products p WHERE p.sku IN (SELECT productsku FROM pairs)) AS matched_rows,
       (SELECT count(DISTINCT p.sku) FROM products p JOIN per_sku s ON s.productsku = p.sku
        WHERE s.n >= 2) AS multiplied_keys"""

AUDIT_CATEGORY_CHOICE_SQL = """WITH pairs AS (
  SELECT DISTINCT productsku, v2productcategory FROM all_sessions
  WHERE productsku IS NOT NULL AND v2productcategory IS NOT NULL
    AND productsku IN (SELECT sku FROM products)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY productsku
                               ORDER BY length(v2productcategory) DESC, v2productcategory) AS pick
  FROM pairs)
SELECT productsku AS sku, v2productcategory,
       CAST(length(v2productcategory) - length(replace(v2productcategory, '/', '')) AS INTEGER) AS depth,
       CAST(length(v2productcategory) AS INTEGER) AS chars, pick = 1 AS chosen
FROM ranked"""
