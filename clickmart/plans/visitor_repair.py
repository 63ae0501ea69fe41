"""Recover visitor ids that a spreadsheet damaged, through intact ids seen on the same visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.ids import exponent_shift, exponent_to_digits, is_damaged_id
from clickmart.plans import model
from clickmart.sources.tables import stage

_DIGITS = 38  # of the widest exact number
_NUMBER = f"decimal({_DIGITS},0)"


def _half_unit(damaged: Column) -> Column:
    """Half a unit of the last digit that an id in exponent form shows; 0 where that is no whole number."""
    zeros = exponent_shift(damaged) - 1
    return F.when(zeros.between(0, _DIGITS - 2), F.rpad(F.lit("5"), zeros + 1, "0")).otherwise("0").cast(_NUMBER)


def repair_visitor_ids(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """(visitid, damaged_id, repaired_id, candidates) for each damaged id of a visit in the hit table.

    A candidate is an intact id on the same visit, in either table, that rounds to the damaged
    one. Only a single candidate is taken.
    """
    damaged = stage(all_sessions.where(is_damaged_id("fullvisitorid") & F.col("fullvisitorid").isNotNull())
                    .select("visitid", F.col("fullvisitorid").alias("damaged_id")).distinct(), "damaged-ids")
    seen = all_sessions.select(*model.VISIT).unionByName(analytics.select(*model.VISIT)).where(~is_damaged_id("fullvisitorid"))
    intact = seen.join(damaged.select("visitid"), "visitid", "left_semi").distinct()
    readable = exponent_shift("damaged_id") <= _DIGITS
    centre = F.when(readable, exponent_to_digits("damaged_id")).try_cast(_NUMBER)
    away = F.abs(F.col("fullvisitorid").try_cast(_NUMBER) - F.col("centre"))
    fits = (damaged.withColumns({"centre": centre, "half": F.when(readable, _half_unit(F.col("damaged_id")))})
            .join(intact, "visitid").where(away <= F.col("half")))
    found = fits.groupBy("visitid", "damaged_id").agg(F.count(F.lit(1)).alias("candidates"), F.min("fullvisitorid").alias("only"))
    return damaged.join(found, ["visitid", "damaged_id"], "left").select(
        "visitid", "damaged_id", F.when(F.col("candidates") == 1, F.col("only")).alias("repaired_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"))


def with_repaired_ids(all_sessions: DataFrame, repairs: DataFrame) -> DataFrame:
    """The hit table with recovered ids in place; other rows are unchanged."""
    known = repairs.where("repaired_id IS NOT NULL").select(
        "visitid", F.col("damaged_id").alias("fullvisitorid"), "repaired_id")
    return all_sessions.join(known, model.VISIT, "left").withColumn(
        "fullvisitorid", F.coalesce("repaired_id", "fullvisitorid")).select(*all_sessions.columns)


# Reference SQL (DuckDB dialect). Damaged ids show few enough digits for exact 38-digit numbers.
REPAIR_VISITOR_IDS_SQL = r"""WITH damaged AS (
  SELECT DISTINCT visitid, fullvisitorid AS damaged_id,
         regexp_extract(fullvisitorid, '^([0-9]+)(?:\.([0-9]*))?[eE]\+?([0-9]+)$', ['whole', 'fraction', 'exponent']) AS p
  FROM all_sessions WHERE NOT regexp_full_match(fullvisitorid, '[0-9]+')),
read AS (SELECT visitid, damaged_id, TRY_CAST(p.whole || p.fraction AS HUGEINT) AS digits,
    TRY_CAST(p.exponent AS INTEGER) - length(p.fraction) AS shift FROM damaged),
intact AS (SELECT visitid, fullvisitorid FROM all_sessions WHERE regexp_full_match(fullvisitorid, '[0-9]+')
  UNION SELECT visitid, fullvisitorid FROM analytics WHERE regexp_full_match(fullvisitorid, '[0-9]+'))
SELECT r.visitid, damaged_id, CASE WHEN count(i.fullvisitorid) = 1 THEN min(i.fullvisitorid) END AS repaired_id,
       count(i.fullvisitorid) AS candidates
FROM read r LEFT JOIN intact i ON i.visitid = r.visitid AND shift BETWEEN 0 AND 18
  AND 2 * abs(CAST(i.fullvisitorid AS HUGEINT) - digits * CAST('1' || repeat('0', shift) AS HUGEINT)) <= CAST('1' || repeat('0', shift) AS HUGEINT)
GROUP BY r.visitid, damaged_id"""
