"""Which catalogue product is meant: by a misspelt name, or by a price and what visitors looked at."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.keys import number_rows
from clickmart.plans import model
from clickmart.sources.tables import stage

MOST_TYPOS = 2


def _plain(name: str) -> Column:
    """A name in lower case, without spaces at the ends and with single ones inside."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def recover_misspelt_orphans(all_sessions: DataFrame, old_price_list: DataFrame, products: DataFrame,
                             most: int = MOST_TYPOS) -> DataFrame:
    """(productsku, sku, distance): catalogue products whose name is at most ``most`` typos from an orphan's.

    A catalogue name is cut into one piece more than there may be typos. Then at least one piece
    stands unharmed in any name that close, moved by no more places than there are typos. So
    names meet by length and piece, and only those that share one are compared in full.
    """
    shown = all_sessions.select("productsku", F.col("v2productname").alias("name")).unionByName(
        old_price_list.select(F.col("sku").alias("productsku"), "name"))
    orphans = shown.where("productsku IS NOT NULL AND name IS NOT NULL").distinct().join(
        products.select(F.col("sku").alias("productsku")), "productsku", "left_anti")
    plain = orphans.select("productsku", _plain("name").alias("name"))
    without_brand = F.when(F.contains("name", F.lit(" ")), F.expr("substring(name, locate(' ', name) + 1)"))
    names = stage(plain.select("productsku", F.explode(F.array_compact(F.array("name", without_brand))).alias("name"))
                  .distinct(), "orphan-names")

    pieces = most + 1
    begin, end = F.expr(f"piece * length div {pieces}"), F.expr(f"(piece + 1) * length div {pieces}")
    piece = lambda: F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece")
    catalogue = stage(products.where("name IS NOT NULL").select(_plain("name").alias("known")).distinct(), "catalogue-names")
    known = (catalogue.select("known", F.length("known").alias("length"), piece())
             .select("known", "length", "piece", F.substring("known", begin + 1, end - begin).alias("part")))
    lengths = F.explode(F.sequence(F.greatest(F.length("name") - most, F.lit(0)), F.length("name") + most)).alias("length")
    moved = F.explode(F.sequence(F.greatest(begin - most, F.lit(0)), begin + most)).alias("at")
    parts = (names.select("name").distinct().select("name", lengths).select("*", piece()).select("*", moved)
             .select("name", "length", "piece", F.expr(f"substring(name, at + 1, ((piece + 1) * length div {pieces}) - "
                                                       f"(piece * length div {pieces}))").alias("part")).distinct())
    near = (parts.join(known, ["length", "piece", "part"]).select("name", "known").distinct()
            .withColumn("distance", F.levenshtein("name", "known", most)).where("distance >= 0"))
    skus = products.select("sku", _plain("name").alias("known"))
    return names.join(near, "name").join(skus, "known").groupBy("productsku", "sku").agg(F.min("distance").alias("distance"))


# What speaks for a product, from near to far: how often it was seen at the price in the
# purchase's own visit, by its visitor, and by anyone.
EVIDENCE = {"visit": model.VISIT, "visitor": ["fullvisitorid"], "anyone": []}
LEARNING_ROUNDS = 12


def _learn_weights(known: DataFrame) -> dict[tuple[int, str], list[float]]:
    """How far to trust each kind of evidence, by expectation maximization.

    ``known`` has a row per purchase with a known product: its half, which kinds of evidence
    there are, and how much of each speaks for that product. The weights of a half are learned
    from the other one. A round brings a few sums to the driver.
    """
    weights: dict[tuple[int, str], list[float]] = {}
    kinds = list(EVIDENCE)
    for _ in range(LEARNING_ROUNDS):
        at = _weight_columns(weights)
        total = reduce(lambda a, b: a + b, [w * F.col(kind) for w, kind in zip(at, kinds)])
        sums = known.where(total > 0).groupBy("half", "available").agg(
            *[F.sum(w * F.col(kind) / total).alias(kind) for w, kind in zip(at, kinds)]).collect()
        # One made-up purchase per kind keeps small groups from trusting a single kind wholly.
        weights = {(r.half, r.available): [(r[kind] + (kind in r.available.split())) for kind in kinds] for r in sums}
        weights = {key: [x / sum(row) for x in row] for key, row in weights.items()}
    return {(1 - half, available): row for (half, available), row in weights.items()}


def _weight_columns(weights: dict[tuple[int, str], list[float]]) -> list[Column]:
    """One weight per kind of evidence for a row's half and available kinds; equal where none is learned."""
    columns = []
    for k in range(len(EVIDENCE)):
        weight = F.lit(1.0 / len(EVIDENCE))
        for (half, available), row in sorted(weights.items()):
            weight = F.when((F.col("half") == half) & (F.col("available") == available), F.lit(row[k])).otherwise(weight)
        columns.append(weight)
    return columns


def allocate_analytics_purchases(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Every purchase with the products that its price allows, and how likely each one is.

    Analytics purchases carry no product. How much to go by what the visitor saw and by what
    others saw is learned from hit purchases, whose product is known. Those are rated as well,
    as if it were not: their own row does not count as evidence, and the weights come from the
    half of them that they are not in.
    """
    hits = stage(model.distinct_hits(all_sessions).select(
        *model.VISIT, F.col("productprice").cast("decimal(20,0)").alias("price"), "productsku",
        model.is_purchase().alias("bought"), F.pmod(F.xxhash64(*all_sessions.columns), F.lit(2)).cast("int").alias("half")), "priced-hits")
    bought = hits.where("bought").select(F.lit("hits").alias("source"), *model.VISIT, "price", F.col("productsku").alias("known_sku"), "half")
    from_analytics = model.purchase_tuples(analytics).select(
        F.lit("analytics").alias("source"), *model.VISIT, F.col("unit_price").cast("decimal(20,0)").alias("price"),
        F.lit(None).cast("string").alias("known_sku"), F.lit(0).alias("half"))
    # Purchases can agree in all of these columns, so a number of the stored row tells them apart.
    purchases = stage(bought.unionByName(from_analytics).withColumn("row", F.monotonically_increasing_id()), "purchases")
    purchases = stage(number_rows(purchases, "purchaseid"), "numbered-purchases").drop("row")

    seen = hits.where("price IS NOT NULL AND productsku IS NOT NULL").withColumnRenamed("productsku", "sku")
    options = purchases
    for kind, keys in reversed(EVIDENCE.items()):
        counts = stage(seen.groupBy(*keys, "price", "sku").agg(F.count(F.lit(1)).alias(kind)), f"seen-by-{kind}")
        options = options.join(counts, ["price"] if kind == "anyone" else [*keys, "price", "sku"], "inner" if kind == "anyone" else "left")
    own = F.coalesce((F.col("sku") == F.col("known_sku")).cast("int"), F.lit(0))
    options = options.withColumns({kind: F.coalesce(F.col(kind), F.lit(0)) - own for kind in EVIDENCE}).where("anyone > 0")
    totals = options.groupBy("purchaseid").agg(*[F.sum(kind).alias(f"all_{kind}") for kind in EVIDENCE])
    available = F.concat_ws(" ", *[F.when(F.col(f"all_{kind}") > 0, F.lit(kind)) for kind in EVIDENCE])
    part = lambda kind: F.coalesce(F.try_divide(F.col(kind), F.col(f"all_{kind}")), F.lit(0.0))
    options = stage(options.join(totals, "purchaseid").withColumn("available", available)
                    .withColumns({kind: part(kind) for kind in EVIDENCE}), "purchase-options")

    weights = _learn_weights(options.where("sku = known_sku").select("half", "available", *EVIDENCE))
    scored = options.withColumn("score", reduce(lambda a, b: a + b, [
        w * F.col(kind) for w, kind in zip(_weight_columns(weights), EVIDENCE)]))
    sums = scored.groupBy("purchaseid").agg(F.sum("score").alias("all_scores"))
    return scored.join(sums, "purchaseid").select(
        "purchaseid", "source", *model.VISIT, F.col("price").cast("long").alias("price"), "known_sku", "sku",
        (F.col("score") / F.col("all_scores")).alias("probability"))


# Reference SQL (DuckDB dialect): every orphan's name against every catalogue name. DuckDB's edit
# distance counts bytes, so the accented letter that price lists use gets a stand-in of one byte.
_PLAIN_SQL = "replace(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), 'é', chr(1))"
RECOVER_MISSPELT_ORPHANS_SQL = f"""WITH shown AS (
  SELECT productsku, {_PLAIN_SQL} AS name FROM (
    SELECT productsku, v2productname AS name FROM all_sessions UNION SELECT sku, name FROM old_price_list)
  WHERE productsku IS NOT NULL AND name IS NOT NULL AND productsku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)),
names AS (SELECT * FROM shown UNION SELECT productsku, substr(name, instr(name, ' ') + 1) FROM shown WHERE contains(name, ' ')),
known AS (SELECT sku, {_PLAIN_SQL} AS known FROM products WHERE name IS NOT NULL)
SELECT productsku, sku, CAST(min(levenshtein(name, known)) AS INTEGER) AS distance
FROM names, known WHERE abs(length(name) - length(known)) <= 2 AND levenshtein(name, known) <= 2 GROUP BY productsku, sku"""
