"""Declared schemas of the raw exports and of the clean model.

Every table is read with an explicit schema; types are never inferred, so a
19-digit visitor id stays text and keeps its leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_MICROS = T.DecimalType(20, 0)
MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(10, 4)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "micros": MONEY_MICROS,
    "money": MONEY,
    "score": SCORE,
}

# Raw exports, columns in file order.
ALL_SESSIONS = _schema(
    "fullvisitorid string, channelgrouping string, time int, country string, city string,"
    "totaltransactionrevenue micros, transactions int, timeonsite int, pageviews int,"
    "sessionqualitydim int, date date, visitid bigint, type string, productrefundamount micros,"
    "productquantity int, productprice micros, productrevenue micros, productsku string,"
    "v2productname string, v2productcategory string, productvariant string, currencycode string,"
    "itemquantity string, itemrevenue micros, transactionrevenue micros, transactionid string,"
    "pagetitle string, searchkeyword string, pagepathlevel1 string, ecommerceaction_type string,"
    "ecommerceaction_step int, ecommerceaction_option string"
)
ANALYTICS = _schema(
    "visitnumber int, visitid bigint, visitstarttime bigint, date date, fullvisitorid string,"
    "userid string, channelgrouping string, socialengagementtype string, units_sold string,"
    "pageviews int, timeonsite string, bounces int, revenue string, unit_price bigint"
)
PRODUCTS = _schema(
    "sku string, name string, orderedquantity int, stocklevel int, restockingleadtime int,"
    "sentimentscore score, sentimentmagnitude score"
)
SALES_BY_SKU = _schema("productsku string, total_ordered int")
SALES_REPORT = _schema(
    "productsku string, total_ordered int, name string, stocklevel int, restockingleadtime int,"
    "sentimentscore score, sentimentmagnitude score"
)
SESSION_EXPORT_LINES = _schema("file_name string, line_no bigint, line string")
OLD_PRICE_LIST = _schema("entry_id bigint, sku string, name string, unit_price bigint")
QUARANTINED_LINES = _schema("file_name string, line_no bigint, line string, reason string")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "all_sessions": ALL_SESSIONS,
    "analytics": ANALYTICS,
    "products": PRODUCTS,
    "sales_by_sku": SALES_BY_SKU,
    "sales_report": SALES_REPORT,
    "session_export_lines": SESSION_EXPORT_LINES,
    "old_price_list": OLD_PRICE_LIST,
}

# Header of a raw hit export: the all_sessions columns in export spelling, same order.
EXPORT_HEADER = (
    "fullVisitorId,channelGrouping,time,country,city,totalTransactionRevenue,transactions,"
    "timeOnSite,pageviews,sessionQualityDim,date,visitId,type,productRefundAmount,"
    "productQuantity,productPrice,productRevenue,productSKU,v2ProductName,v2ProductCategory,"
    "productVariant,currencyCode,itemQuantity,itemRevenue,transactionRevenue,transactionId,"
    "pageTitle,searchKeyword,pagePathLevel1,eCommerceAction_type,eCommerceAction_step,"
    "eCommerceAction_option"
)

# Clean model.
VISITORS = _schema("fullvisitorid string, country string, city string, totalviews bigint")
SESSIONS = _schema(
    "sessionid bigint, visitid bigint, fullvisitorid string, transactionid bigint, date date,"
    "timeonsite int, sessionqualitydim int"
)
ACTIONS = _schema(
    "actionid bigint, visitid bigint, sessionid bigint, time int, channelgrouping string,"
    "type string, pagetitle string, pagepathlevel1 string, ecommerceaction_type string,"
    "ecommerceaction_step int, ecommerceaction_option string"
)
TRANSACTIONS = _schema(
    "transactionid bigint, oldtransactionid string, visitid bigint, fullvisitorid string,"
    "sku string, totaltransactionrevenue money, currencycode string, transactions int,"
    "productquantity int, productrevenue money, productprice money"
)
CLEAN_PRODUCTS = _schema(
    "sku string, name string, productcategory string, orderedquantity int, stocklevel int,"
    "restockingleadtime int"
)
SALES = _schema("sku string, total_ordered int, sentimentscore score, sentimentmagnitude score")

SKU_CATEGORIES = _schema("productsku string, productcategory string")

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "visitors": VISITORS,
    "sessions": SESSIONS,
    "actions": ACTIONS,
    "transactions": TRANSACTIONS,
    "products": CLEAN_PRODUCTS,
    "sales": SALES,
}

# Keys of the clean model: table -> primary key column.
PRIMARY_KEYS: dict[str, str] = {
    "visitors": "fullvisitorid",
    "sessions": "sessionid",
    "actions": "actionid",
    "transactions": "transactionid",
    "products": "sku",
    "sales": "sku",
}

# Foreign keys of the clean model: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("sessions", "fullvisitorid", "visitors", "fullvisitorid"),
    ("sessions", "transactionid", "transactions", "transactionid"),
    ("actions", "sessionid", "sessions", "sessionid"),
    ("transactions", "sku", "products", "sku"),
    ("transactions", "sku", "sales", "sku"),
    ("sales", "sku", "products", "sku"),
)
