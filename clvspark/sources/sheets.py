"""The two yearly sales sheets, read under one declared schema.

The schema is declared, never inferred: a file whose column types differ
from it is rejected before any row is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# Column headers of the original spreadsheet export, and the standard names
# the jobs use for them.
EXPORT_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Sheet label -> table name of that sheet.
SHEET_TABLES = {"2009-2010": "lines_2009_2010", "2010-2011": "lines_2010_2011"}


class SchemaMismatch(ValueError):
    """A source file does not carry the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType = LINE_SCHEMA) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {have[field.name].simpleString()} instead of {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """One sheet with the declared schema: the file's own types are checked
    against the declaration (footer only) before any row is read."""
    check_schema(spark.read.parquet(path).schema)
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def load_union(spark: SparkSession, data_dir: str, with_sheet: bool = True) -> DataFrame:
    """Both sheets appended (UNION ALL): nothing removed, repeats and the
    lines present in both sheets kept.  ``sheet`` names the source sheet."""
    parts = []
    for label, table in SHEET_TABLES.items():
        part = read_sheet(spark, table_path(data_dir, table))
        if with_sheet:
            part = part.withColumn("sheet", F.lit(label))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of both sheets with the eight source columns."""
    return load_union(spark, data_dir, with_sheet=False)


def source_columns() -> list[Column]:
    return [F.col(c) for c in LINE_COLUMNS]
