"""Readers for the shipped log tables and dimensions, with fixed schemas.

Every reader takes the folder that holds the ``<name>.parquet`` tables. A
fixed schema means no inference pass over the files and a stable result type
whatever the files hold; Parquet column pruning and filter pushdown still
apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file STRING, line_no BIGINT, value STRING"
API_REQUEST_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, method STRING, path STRING, x_real_ip STRING, "
    "x_forwarded_for STRING, remote_addr STRING"
)
GEO_NETWORK_SCHEMA = (
    "network STRING, country STRING, country_code STRING, city STRING, lat DOUBLE, lon DOUBLE"
)
LOG_FILE_SCHEMA = (
    "file STRING, host STRING, kind STRING, utc_offset_minutes INT, modified_at TIMESTAMP"
)

SCHEMAS = {
    "access_lines": LINE_SCHEMA,
    "ban_lines": LINE_SCHEMA,
    "firewall_lines": LINE_SCHEMA,
    "api_requests": API_REQUEST_SCHEMA,
    "geo_networks": GEO_NETWORK_SCHEMA,
    "log_files": LOG_FILE_SCHEMA,
    "fleet_access_lines": LINE_SCHEMA,
    "fleet_firewall_lines": LINE_SCHEMA,
    "fleet_files": LOG_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def fleet_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines of all web hosts."""
    return read_table(spark, data_dir, "fleet_access_lines")


def fleet_firewall_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall lines of all web hosts."""
    return read_table(spark, data_dir, "fleet_firewall_lines")


def fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the web hosts' log files."""
    return read_table(spark, data_dir, "fleet_files")


def ban_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ban_lines")


def firewall_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firewall_lines")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def geo_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_networks")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")
