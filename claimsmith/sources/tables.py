"""Reading the input tables.

Every table lives in one folder as ``<name>.parquet`` (a file or a directory of files).
Scans use the declared schema, so Catalyst can prune columns and push filters into the
Parquet reader without a schema-inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).ph_f_claim``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return load(self.spark, self.tables_dir, name)
