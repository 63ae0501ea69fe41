"""The clean model as it is stored, and how later deliveries of hits and analytics change it.

The six clean tables are written once, from the hits. Everything merged after that is a batch
in one commit log beside them, whether it came from the analytics export, from a stream of it
or from new hit exports. ``StoredModel`` reads the tables with all batches applied.

What the model should hold follows from all rows delivered so far: the purchases among the
hits, and those of analytics on visits that no hit covers, by visitors that some hit knows. A
merge compares this with what the model holds, for the visitors that the delivery touches.
So purchases that arrived before their visitor was known join later, and those on a visit that
hits cover at last give way to the hits' own, with their sessions and actions. In whatever
order deliveries come, the model ends up the same but for its ids.

A merge works on the log as it found it and commits one batch. If another writer was faster,
it starts again on what is there now, so nothing gets lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickmart.functions.money import integer_text
from clickmart.operators.edits import insert_select
from clickmart.operators.keys import next_key, number_rows
from clickmart.operators.relational import absent_from
from clickmart.plans import cleaning, model
from clickmart.sources import increments
from clickmart.sources.schemas import (
    ACTIONS, ALL_SESSIONS, ANALYTICS, QUARANTINED_LINES, SESSIONS, SKU_CATEGORIES, TRANSACTIONS, VISITORS)
from clickmart.sources.tables import read_clean, stage


def _columns(schema: StructType, *names: str) -> list[StructField]:
    return [schema[name] for name in names]


_VISIT = _columns(SESSIONS, *model.VISIT)
_TUPLE = _columns(ANALYTICS, *model.ANALYTICS_PURCHASE_TUPLE)
# An analytics row, hit by hit, counts once however often and for whatever start time it is sent.
IMPRESSION = StructType([f for f in ANALYTICS.fields if f.name != "visitstarttime"])
# What a batch can hold. The first four are the rows delivered, the others what they change.
PARTS = {
    "hit": ALL_SESSIONS,
    "quarantined": QUARANTINED_LINES,
    "purchase_row": StructType(_TUPLE),
    "visit_day": StructType(_VISIT + _columns(SESSIONS, "date", "timeonsite")),
    "transaction": TRANSACTIONS,
    "session": SESSIONS,
    "action": ACTIONS,
    "merged_purchase": StructType(_TUPLE + _columns(TRANSACTIONS, "transactionid")),
    "merged_impression": StructType([*IMPRESSION.fields, *_columns(ACTIONS, "actionid", "sessionid")]),
    "covered": StructType(_VISIT),
    "visitor": VISITORS,
    "category": SKU_CATEGORIES,
}


class StoredModel:
    """The clean tables of a folder with the batches of its log applied, up to number ``until``."""

    def __init__(self, spark: SparkSession, clean_dir: str, until: int | None = None):
        self.spark, self.clean_dir, self.log_dir = spark, clean_dir, f"{clean_dir}/merges"
        self.version = max((b for b in increments.committed(spark, self.log_dir) if until is None or b <= until), default=0)

    def _log(self, part: str) -> DataFrame:
        """Rows of one part in all batches: a struct column named like the part, and ``batch``.

        No other part is declared. Spark takes the files' size times the share of the declared
        columns that a query reads for the size of a table; beside the columns of all parts, one
        with millions of rows would look small enough to be sent whole through the driver.
        """
        schema = StructType([StructField(part, PARTS[part]), StructField("batch", LongType())])
        log = increments.read(self.spark, self.log_dir, until=self.version, schema=schema)
        return self.spark.createDataFrame([], schema) if log is None else log.where(F.col(part).isNotNull())

    def merged(self, part: str, batch: int | None = None) -> DataFrame:
        """Rows of one part in all batches, or in one."""
        log = self._log(part)
        return (log if batch is None else log.where(F.col("batch") == batch)).select(f"{part}.*")

    def current(self, part: str) -> DataFrame:
        """Merged rows of a part with a visit, without those that gave way to hits in a later batch."""
        rows = self._log(part).select(f"{part}.*", "batch")
        covered = self._log("covered").select(
            *[F.col(f"covered.{c}").alias(f"covered_{c}") for c in model.VISIT], F.col("batch").alias("covered_in"))
        gone = ((rows["visitid"] == F.col("covered_visitid")) & (rows["fullvisitorid"] == F.col("covered_fullvisitorid"))
                & (rows["batch"] < F.col("covered_in")))
        return rows.join(covered, gone, "left_anti").drop("batch")

    def _latest(self, part: str, key: str) -> DataFrame:
        """The rows of a part that the last batch to touch their key wrote."""
        return self._log(part).groupBy(F.col(f"{part}.{key}").alias("key")).agg(F.max_by(part, "batch").alias(part)).select(f"{part}.*")

    def base(self, name: str) -> DataFrame:
        """A clean table as it was first written."""
        return read_clean(self.spark, self.clean_dir, name)

    @property
    def transactions(self) -> DataFrame:
        return self.base("transactions").unionByName(self.current("transaction"))

    @property
    def sessions(self) -> DataFrame:
        return self.base("sessions").unionByName(self.current("session"))

    @property
    def actions(self) -> DataFrame:
        gone = self.merged("session").select("sessionid").subtract(self.current("session").select("sessionid"))
        return self.base("actions").unionByName(self.merged("action").join(gone, "sessionid", "left_anti").select(*ACTIONS.names))

    @property
    def visitors(self) -> DataFrame:
        base, changed = self.base("visitors"), self._latest("visitor", "fullvisitorid")
        return base.join(changed.select("fullvisitorid"), "fullvisitorid", "left_anti").unionByName(changed)

    @property
    def products(self) -> DataFrame:
        base = self.base("products")
        changed = self._latest("category", "productsku").select(
            F.col("productsku").alias("sku"), F.col("productcategory").alias("changed"), F.lit(True).alias("is_changed"))
        return base.join(changed, "sku", "left").withColumn(
            "productcategory", F.when(F.col("is_changed"), F.col("changed")).otherwise(F.col("productcategory"))) \
            .select(*base.columns)

    def tables(self) -> cleaning.CleanModel:
        """All six clean tables."""
        return cleaning.CleanModel(self.visitors, self.sessions, self.actions, self.transactions, self.products, self.base("sales"))

    def next_id(self, table: str, part: str, key: str) -> int:
        """The first id never handed out, not even to rows that are gone."""
        return next_key(self.base(table).select(key).unionByName(self.merged(part).select(key)), key)

    def commit(self, parts: dict[str, DataFrame]) -> int | None:
        """Add a batch to the log; returns its number, or None if another writer was first."""
        rows = {name: insert_select(self.spark.createDataFrame([], PARTS[name]), df) for name, df in parts.items()}
        batch = self.version + 1
        return batch if increments.append(increments.together(rows), self.log_dir, batch) else None


def _of_visits(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose visit id occurs in ``others``; NULLs are equal."""
    ids = others.select(F.col("visitid").alias("of_visitid"))
    return rows.join(ids, rows["visitid"].eqNullSafe(ids["of_visitid"]), "left_semi")


def _touched_visitors(hits: DataFrame, known: DataFrame) -> DataFrame:
    """The clean visitor rows of everyone with a new hit, over all their hits."""
    before = known.join(hits.select("fullvisitorid"), "fullvisitorid", "left_semi").select(*hits.columns)
    return model.visitor_profiles(before.unionByName(hits))


def _changed_categories(hits: DataFrame, known: DataFrame, products: DataFrame) -> DataFrame:
    """(productsku, productcategory) of catalogue products whose category the new hits change."""
    before = known.join(hits.select("productsku"), "productsku", "left_semi").select(*hits.columns)
    found = model.sku_categories(before.unionByName(hits))
    old = products.select("sku", F.col("productcategory").alias("old")).dropDuplicates(["sku"])
    return found.join(old, found["productsku"] == old["sku"]).where(
        ~F.col("old").eqNullSafe(F.col("productcategory"))).select("productsku", "productcategory")


def _from_hits(stored: StoredModel, hits: DataFrame, known: DataFrame) -> dict[str, DataFrame]:
    """What new hits add and change by themselves. A hit on a session row that exists joins it."""
    # Only visits that analytics brought can give way, and only to their first hits.
    brought = stored.merged("session").select(*model.VISIT).unionByName(stored.merged("transaction").select(*model.VISIT))
    covered = stage(model.known_visits(hits).join(brought, model.VISIT, "left_semi").join(
        _of_visits(known, hits).select(*model.VISIT), model.VISIT, "left_anti"), "covered-visits")
    keyed = cleaning.keyed_hits(hits)
    for key, table, part in (("actionid", "actions", "action"), ("transactionid", "transactions", "transaction")):
        keyed = keyed.withColumn(key, F.col(key) + F.lit(stored.next_id(table, part, key) - 1))
    keyed = stage(keyed, "keyed-new-hits")
    tuple_ = [*model.SESSION_COLUMNS, "transactionid"]
    sessions = stage(_of_visits(stored.sessions, hits).join(covered, model.VISIT, "left_anti").select(*SESSIONS.names),
                     "sessions-of-new-hits")
    tuples = stage(absent_from(keyed.select(*tuple_).distinct(), sessions, tuple_), "new-session-rows")
    added = stage(number_rows(tuples, "sessionid", order_by=tuple_, start=stored.next_id("sessions", "session", "sessionid"))
                  .select(*SESSIONS.names), "new-sessions")
    return {"hit": hits, "covered": covered, "session": added, "transaction": stage(cleaning.transactions_from_hits(keyed), "new-transactions"),
            "action": cleaning.actions_from_hits(keyed, sessions.unionByName(added)),
            "visitor": _touched_visitors(hits, known), "category": _changed_categories(hits, known, stored.products)}


def session_rows(purchases: DataFrame, days: DataFrame) -> DataFrame:
    """What makes up the sessions of these purchases: one row per purchase and day of its visit.

    Days are looked up by visit and never gathered by visitor: a crawler has a large share of
    them, which one task would have to hold.
    """
    columns = [*model.VISIT, "transactionid", "date", "timeonsite"]
    return purchases.select(*model.VISIT, "transactionid").join(days, model.VISIT).select(*columns).distinct()


def _from_analytics(stored: StoredModel, bought: DataFrame, days: DataFrame, hits: DataFrame, visitors: DataFrame,
                    before: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Transactions and sessions of analytics purchases that the model lacks, for these visitors.

    ``bought`` and ``days`` are all purchase tuples and visit days delivered, ``hits`` all hits,
    and ``before`` what the same batch adds from new hits.
    """
    of_touched = lambda df: df.join(visitors, "fullvisitorid", "left_semi")
    tuple_ = model.ANALYTICS_PURCHASE_TUPLE
    visits = stage(of_touched(hits.select(*model.VISIT).distinct()), "known-visits")
    wanted = model.rows_of_new_visits(bought.select(*tuple_).distinct(), visits, visits)
    held = of_touched(stored.merged("merged_purchase")).join(visits, model.VISIT, "left_anti")
    held = stage(held.select(*tuple_, "transactionid"), "merged-purchases")
    start = {key: next_key(before[part], key) if part in before and not before[part].isEmpty() else
             stored.next_id(f"{part}s", part, key) for part, key in (("transaction", "transactionid"), ("session", "sessionid"))}
    added = stage(number_rows(stage(absent_from(wanted, held, tuple_), "new-purchase-tuples"), "transactionid",
                              start=start["transactionid"], order_by=tuple_), "new-purchases")
    rows = session_rows(held.unionByName(added), days)
    columns = rows.columns
    rows = absent_from(rows, stored.merged("session").where("transactionid IS NOT NULL"), columns)
    sessions = number_rows(stage(rows, "new-session-rows"), "sessionid", start=start["sessionid"], order_by=columns)
    return {"merged_purchase": added, "session": sessions,
            "transaction": model.analytics_purchase_amounts(added, keep=["transactionid"])}


def _changes(stored: StoredModel, all_sessions: DataFrame, hits: DataFrame | None, analytics: DataFrame | None,
             quarantined: DataFrame | None) -> dict[str, DataFrame]:
    """The parts of the batch that brings these deliveries in; empty if they hold nothing new."""
    parts: dict[str, DataFrame] = {}
    known = all_sessions.select(*ALL_SESSIONS.names).unionByName(stored.merged("hit"))
    if quarantined is not None:
        parts["quarantined"] = quarantined.distinct().subtract(stored.merged("quarantined"))
    if hits is not None:
        hits = hits.select(*ALL_SESSIONS.names)
        parts["hit"] = hits.subtract(_of_visits(known, hits))
    if analytics is not None:
        parts["purchase_row"] = absent_from(model.purchase_tuples(analytics), stored.merged("purchase_row"),
                                            model.ANALYTICS_PURCHASE_TUPLE)
        day = PARTS["visit_day"].names
        days = analytics.select(*model.VISIT, "date", integer_text("timeonsite").alias("timeonsite")).distinct()
        parts["visit_day"] = absent_from(days, stored.merged("visit_day"), day)
    parts = {name: stage(df, f"new-{name}-rows") for name, df in parts.items()}
    parts = {name: df for name, df in parts.items() if not df.isEmpty()}
    touched = [df.select("fullvisitorid") for name, df in parts.items() if name != "quarantined"]
    if not touched:
        return parts
    from_hits = _from_hits(stored, parts["hit"], known) if "hit" in parts else {}
    delivered = lambda name: stored.merged(name).unionByName(parts[name]) if name in parts else stored.merged(name)
    visitors = touched[0]
    for more in touched[1:]:
        visitors = visitors.unionByName(more)
    visitors = stage(visitors.where("fullvisitorid IS NOT NULL").distinct(), "touched-visitors")
    merged = _from_analytics(stored, delivered("purchase_row"), delivered("visit_day"),
                             known.unionByName(parts["hit"]) if "hit" in parts else known, visitors, from_hits)
    parts |= {name: df for name, df in from_hits.items() if name not in merged}
    for name, df in merged.items():
        shape = lambda rows: insert_select(stored.spark.createDataFrame([], PARTS[name]), rows)
        parts[name] = shape(df).unionByName(shape(from_hits[name])) if name in from_hits else df
    return parts


def merge_deliveries(spark: SparkSession, clean_dir: str, all_sessions: DataFrame, hits: DataFrame | None = None,
                     analytics: DataFrame | None = None, quarantined: DataFrame | None = None) -> int | None:
    """Bring new hits and analytics rows into the model of ``clean_dir``; returns the batch's number.

    ``all_sessions`` is the hit table that the model was first built from. Rows delivered before
    change nothing; if there are no others, no batch is written and None returned. Ids stay as
    they are, and new ones follow the largest ever given.
    """
    while True:
        stored = StoredModel(spark, clean_dir)
        parts = _changes(stored, all_sessions, hits, analytics, quarantined)
        if not parts:
            return None
        batch = stored.commit(parts)
        if batch is not None:
            return batch
