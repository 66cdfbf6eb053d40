"""Readers for the raw sales feed, the landed feed lines and published FX rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven text columns of the raw feed, in feed order.
RAW_COLUMNS: list[str] = [
    "transaction_id",
    "customer_id",
    "customer_email",
    "product_sku",
    "quantity",
    "amount",
    "currency",
    "order_date",
    "ship_country",
    "payment_method",
    "category",
]
# Load metadata that identifies a row: its file and line.
LINE_KEY: list[str] = ["source_file", "line_no"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

SALES_RECORDS_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate_date", T.DateType(), True),
        T.StructField("usd_rate", T.DecimalType(18, 8), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

SCHEMAS = {
    "sales_records": SALES_RECORDS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, if any."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_records")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def read_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_rates")
