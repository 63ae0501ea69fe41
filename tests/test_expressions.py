"""Hand-computed cases for the expressions whose SQL meaning differs from Spark's defaults."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from clickmart.functions.money import micros_to_currency, percent, round_ratio
from clickmart.functions.text import delete_chars, leaf_category, strip_first_word, truncate
from clickmart.operators import quality
from clickmart.operators.edits import delete_where, update_where
from clickmart.operators.relational import anti_join_not_in, count_distinct_tuples, top_per_group


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ids_stay_text(spark):
    df = spark.createDataFrame([("007",), ("9900000000000000001",)], "id string")
    assert [r.id for r in df.collect()] == ["007", "9900000000000000001"]


def test_strip_first_word_keeps_following_space(spark):
    got = _one(spark, [("Acme Blue Mug",), ("Solo",), (None,), ("  Lead Word x",)],
               "n string", strip_first_word("n"))
    assert got == [" Blue Mug", "", None, "   Word x"]


def test_leaf_category(spark):
    rows = [("Home/Kitchen/Mugs/",), ("Hats",), ("Toys/",), ("(not set)",), (None,),
            ("${escCatTitle}",), ("Home/Shop by Brand/Acme/",), ("Home/Bags//",)]
    got = _one(spark, rows, "p string", leaf_category("p"))
    assert got == ["Mugs", "Hats", "Toys", None, None, None, None, "Bags"]


def test_truncate_and_delete_chars(spark):
    assert _one(spark, [("abcdefgh",)], "s string", truncate("s", 3)) == ["abc"]
    assert _one(spark, [("7.1234E+18",)], "s string", delete_chars("s", ".")) == ["71234E+18"]


def test_micros_round_half_up_to_cents(spark):
    rows = [(12345000,), (12344999,), (-12345000,), (None,)]
    got = _one(spark, rows, "m long", micros_to_currency("m"))
    assert got == [Decimal("12.35"), Decimal("12.34"), Decimal("-12.35"), None]
    assert _one(spark, [("0042000000",), ("x",)], "m string", micros_to_currency("m")) == [
        Decimal("42.00"), None]


def test_round_ratio_is_exact_at_boundaries(spark):
    # 1/8 = 0.125 rounds up; 2/3 = 0.666.. rounds up; -1/8 rounds away from zero.
    df = spark.createDataFrame([(1, 8), (2, 3), (-1, 8), (5, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.67"), Decimal("-0.13"), None, None]
    # A value just below a half must not round up, however large the denominator.
    big = spark.createDataFrame([(4999999, 1000000000)], "a long, b long")
    assert big.select(round_ratio(F.col("a"), F.col("b"), 2)).first()[0] == Decimal("0.00")
    assert big.select(percent(F.col("a"), F.col("b"), 3)).first()[0] == Decimal("0.500")


def test_round_to_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 0).cast("int")).collect()]
    assert got == [3, -3, 2]


def test_count_distinct_tuples_counts_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, None), (1, None)], "a int, b int")
    assert df.agg(count_distinct_tuples("a", "b")).first()[0] == 3
    assert df.agg(count_distinct_tuples("b")).first()[0] == 2
    empty = df.where("a > 100")
    assert empty.agg(count_distinct_tuples("a"), count_distinct_tuples("a", "b")).first() == (0, 0)


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "category string")
    kept = delete_where(df, F.col("category") == "x")
    assert sorted([r.category for r in kept.collect()], key=str) == [None, "y"]


def test_update_where_only_touches_matching_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = update_where(df, {"v": F.lit("z")}, F.col("v") == "a")
    assert sorted([tuple(r) for r in out.collect()]) == [(1, "z"), (2, None)]


def test_not_in_follows_sql_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    without_null = spark.createDataFrame([(1,)], "k int")
    assert anti_join_not_in(child, with_null, "k", "k").count() == 0
    assert [r.k for r in anti_join_not_in(child, without_null, "k", "k").collect()] == [2]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("US", "a", 2), ("US", "b", 2), ("US", "c", 1), ("FR", "d", 1)],
                               "country string, name string, n long")
    got = sorted(tuple(r) for r in top_per_group(df, ["country"], "n").collect())
    assert got == [("FR", "d", 1, 1), ("US", "a", 2, 1), ("US", "b", 2, 1)]


def test_preview_and_intersect(spark):
    from clickmart.operators.relational import intersect_distinct, preview, union_distinct
    from clickmart.sources.tables import empty_table

    a = spark.createDataFrame([(3, None), (1, "x"), (2, "y"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, None)], "k int, v string")
    assert [r.k for r in preview(a, 2, ["k", "v"]).collect()] == [1, 1]
    assert sorted(tuple(r) for r in intersect_distinct(a, b).collect()) == [(1, "x"), (3, None)]
    assert union_distinct(a, b).count() == 3
    assert empty_table(spark, "sessions").columns[0] == "sessionid"


def test_duplicate_key_rows_are_counted_as_listed(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "a"), (3, "c"), (3, "c"), (3, "c")]
    df = spark.createDataFrame(rows, "k int, v string")
    listed = quality.find_duplicate_keys(df, ["k", "v"]).count()
    assert quality.count_duplicate_key_rows(df, ["k", "v"]).first().rows == listed == 5
    assert quality.count_duplicate_key_rows(df.limit(0), ["k", "v"]).first().rows == 0


def test_orphans_of_grouped_rows_count_what_they_stand_for(spark):
    child = spark.createDataFrame([("a", "x", 2), ("a", "y", 3), ("b", "x", 4), (None, "x", 5)], "k string, n string, times long")
    parent = spark.createDataFrame([("b",), (None,)], "k string")
    assert quality.foreign_key_violations(child, "k", parent, "k", F.col("times")).first() == (5, 1)
    assert quality.foreign_key_violations(child, "k", parent, "k").first() == (2, 1)
