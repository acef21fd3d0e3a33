"""Named parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    Parquet keeps column pruning and filter push-down: later selects and filters
    reach the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))
