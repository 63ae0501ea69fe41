"""Matching products by misspelt names and by price."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.plans.product_matching import recover_misspelt_orphans


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_name_within_two_typos_is_found(spark):
    # Made-up names, short and full of repeats, so that pieces of them occur in many places.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(0, 5)))
    names = lambda n: [rng.choice([None, "  ".join(word() for _ in range(rng.randint(1, 3)))]) for _ in range(n)]
    hits = [(f"o{k % 40}", name) for k, name in enumerate(names(80))]
    prices = [(rng.choice([None, f"o{k}", f"c{k}"]), name) for k, name in enumerate(names(40))]
    catalogue = [(f"c{k}", name) for k, name in enumerate(names(50))]
    got = recover_misspelt_orphans(spark.createDataFrame(hits, "productsku string, v2productname string"),
                                   spark.createDataFrame(prices, "sku string, name string"),
                                   spark.createDataFrame(catalogue, "sku string, name string"))
    plain = lambda name: " ".join(w for w in name.lower().split(" ") if w)
    want = {}
    for sku, name in hits + prices:
        if sku is None or name is None or sku in {c for c, _ in catalogue}:
            continue
        own = plain(name)
        for form in {own, own.split(" ", 1)[-1]}:
            for other, known in catalogue:
                if known is not None and (d := _distance(form, plain(known))) <= 2:
                    want[sku, other] = min(d, want.get((sku, other), 9))
    assert {(r.productsku, r.sku): r.distance for r in got.collect()} == want
    assert len(want) == got.count() > 100


def test_likely_products_are_right_and_a_purchase_says_nothing_about_itself(spark, data_root):
    options = jobs.allocate_analytics_purchases(spark, f"{data_root}/sf0.1").cache()
    sums = options.groupBy("purchaseid").agg(F.sum("probability").alias("p")).agg(F.min("p"), F.max("p")).first()
    assert 1 - 1e-9 < sums[0] <= sums[1] < 1 + 1e-9
    true = F.sum(F.when(F.col("sku") == F.col("known_sku"), F.col("probability")).otherwise(0))
    several = options.where("source = 'hits'").groupBy("purchaseid").agg(true.alias("p"), F.count(F.lit(1)).alias("n")).where("n > 1")
    quality = several.agg(F.avg("p"), F.avg(1 / F.col("n")), F.count(F.lit(1))).first()
    assert quality[2] >= 200 and quality[0] > quality[1] + 0.3
    sure = options.where("source = 'hits' AND probability > 0.8").agg(F.avg((F.col("sku") == F.col("known_sku")).cast("int"))).first()[0]
    assert sure > 0.8
