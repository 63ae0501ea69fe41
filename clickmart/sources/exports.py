"""Raw comma-separated hit exports.

Two entry points:

* ``read_csv_export`` loads export files with Spark's CSV reader and an
  explicit schema; ``strict`` fails on the first value that does not fit.
* ``parse_export_lines`` types a table of export *lines* (file name, line
  number, text), keeping good records and quarantining the rest with their
  file, line number and reason. It is a map-only job: every line is split and
  typed by built-in expressions inside whole-stage codegen, with no shuffle.

A line is a record of exactly 32 fields in header order. A field wrapped in
double quotes may hold commas, and a doubled quote inside stands for one
quote; an empty field is NULL. Whole numbers, micros and ``yyyyMMdd`` dates
must convert exactly; anything else makes the line bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.sources.schemas import ALL_SESSIONS

# One CSV field after its leading comma (the line is prefixed with one, so
# every match consumes at least a character and empty fields are never
# skipped): a quoted field with inner quotes doubled, or an unquoted run
# without commas and quotes. Possessive quantifiers keep very long fields from
# exhausting the regex engine's stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{8}$"
EXPORT_DATE_FORMAT = "yyyyMMdd"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = ALL_SESSIONS,
                    strict: bool = True, date_format: str = EXPORT_DATE_FORMAT) -> DataFrame:
    """Load comma-separated export files with a header, typed by ``schema``.

    Types are never inferred, so ids keep their leading zeros. Quoted fields
    use doubled quotes. ``strict`` fails the load on the first bad value;
    otherwise bad values become NULL.
    """
    return spark.read.csv(path, schema=schema, header=True, quote='"', escape='"',
                          nullValue="", dateFormat=date_format,
                          mode="FAILFAST" if strict else "PERMISSIVE")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return (F.when(field == "", F.lit(None).cast("string"))
             .when(field.startswith('"'), inner)
             .otherwise(field))


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, converts) for one field's text."""
    if isinstance(data_type, T.StringType):
        return text, F.lit(True)
    if isinstance(data_type, T.DateType):
        value = F.when(text.rlike(_DATE), F.try_to_date(text, EXPORT_DATE_FORMAT))
    else:
        value = F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    return value, text.isNull() | value.isNotNull()


@dataclass
class ParsedExport:
    """Good records (typed hit rows) and quarantined lines with reasons."""

    rows: DataFrame
    quarantine: DataFrame


def _typed_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Every non-header line with its typed fields and a reason when it is bad.

    Three projections split the line once, unquote each field once and type
    each field once. The typed row is then emitted through a one-element
    ``inline``: a filter on ``reason`` cannot be pushed below that, so callers
    that keep only good or only bad lines do not re-run the parsing inside
    their filter.
    """
    n = len(schema.fields)
    body = lines.where(F.col("line_no") != 1)
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_FIELD), 1)
    split = body.select("file_name", "line_no", "line", raw.alias("raw"))
    texts = split.select(
        "file_name", "line_no", "line", F.size("raw").alias("n_fields"),
        ((F.size("raw") == n) & (F.concat_ws(",", "raw") == F.col("line"))).alias("well_formed"),
        *[_unquote(F.get("raw", i)).alias(f"text_{i}") for i in range(n)])

    values, oks = [], []
    for i, f in enumerate(schema.fields):
        value, ok = _typed(F.col(f"text_{i}"), f.dataType)
        values.append(F.when(F.col("well_formed"), value).cast(f.dataType).alias(f.name))
        oks.append(ok.alias(f"ok_{i}"))
    typed = texts.select("file_name", "line_no", "line", "n_fields", "well_formed", *values, *oks)

    reasons = [F.when(~F.col(f"ok_{i}"),
                      F.lit(f"{f.name} does not convert to {f.dataType.simpleString()}"))
               for i, f in enumerate(schema.fields)]
    shape = F.when(F.trim(F.col("line")) == "", F.lit("blank line")).when(
        ~F.col("well_formed"),
        F.concat(F.lit(f"expected {n} well-quoted fields, found "), F.col("n_fields").cast("string")))
    reason = F.coalesce(shape, F.when(F.col("well_formed"), F.coalesce(*reasons)))
    names = [f.name for f in schema.fields]
    row = F.struct(F.col("file_name"), F.col("line_no"), F.col("line"), reason.alias("reason"),
                   *[F.col(c) for c in names])
    return typed.select(F.inline(F.array(row)))


def parse_export_lines(lines: DataFrame, schema: T.StructType = ALL_SESSIONS) -> ParsedExport:
    """Type raw export lines into hit rows; bad lines go to quarantine.

    Line 1 of each file is the header and gives no row. Equal lines at
    different places give separate rows.
    """
    typed = _typed_lines(lines, schema)
    typed_cols = [f.name for f in schema.fields]
    rows = typed.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_cols)
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return ParsedExport(rows=rows, quarantine=quarantine)


def parse_export_lines_strict(lines: DataFrame, schema: T.StructType = ALL_SESSIONS) -> DataFrame:
    """Typed hit rows; the job fails on the first bad line, naming file, line and reason."""
    typed = _typed_lines(lines, schema)
    failure = F.raise_error(F.concat(
        F.lit("bad export line "), F.col("file_name"), F.lit(":"),
        F.col("line_no").cast("string"), F.lit(": "), F.col("reason")))
    guarded = F.when(F.col("reason").isNull(), F.col("file_name")).otherwise(failure.cast("string"))
    return typed.select(guarded.alias("file_name"), "line_no",
                        *[f.name for f in schema.fields])


def _typed_lines_sql(schema: T.StructType) -> str:
    """Reference SQL (DuckDB dialect) typing export lines with its own regex engine."""
    typed, checks = [], []
    for i, f in enumerate(schema.fields, start=1):
        x = f"v[{i}]"
        if isinstance(f.dataType, T.StringType):
            value = x
        elif isinstance(f.dataType, T.DateType):
            value = (f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') "
                     f"THEN CAST(TRY_STRPTIME({x}, '%Y%m%d') AS DATE) END")
        else:
            sql_type = {"int": "INTEGER", "bigint": "BIGINT"}.get(
                f.dataType.simpleString(), "DECIMAL(20,0)")
            value = f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {sql_type}) END"
        typed.append(f"{value} AS {f.name}")
        checks.append(f"({x} IS NULL OR ({value}) IS NOT NULL)")
    n = len(schema.fields)
    return f"""WITH body AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM session_export_lines WHERE line_no <> 1),
fields AS (
  SELECT file_name, line_no,
         list_transform(raw, lambda f: CASE WHEN f = '' THEN NULL
                                            WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                                            ELSE f END) AS v
  FROM body WHERE len(raw) = {n} AND array_to_string(raw, ',') = line)
SELECT file_name, line_no, {', '.join(typed)}
FROM fields WHERE {' AND '.join(checks)}"""


LOAD_SESSION_EXPORTS_SQL = _typed_lines_sql(ALL_SESSIONS)
