"""Writing job results.

Parquet has no in-place update, so every change is one of three writes:

* ``write_snapshot``: write a complete result, partitioned, to a new location. Whoever needs it
  learns the location only once the write is complete.
* ``append``: add rows to an append-only table, such as a run log.
* ``write_state``: write a new state of a table to a fresh location. Overwriting a path
  that the plan itself reads deletes the input before it is read, so never do that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimsmith.session import fresh_location, path_exists


def write_snapshot(df: DataFrame, path: str, partition_by: str = "population_id") -> None:
    """Write ``df`` to the new folder ``path``, one partition for each ``partition_by``."""
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return read_table(spark, path, schema) if path_exists(spark, path) else None


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_state(spark: SparkSession, df: DataFrame, *name: str) -> str:
    """Write ``df`` as a new state of table ``name`` and return its fresh location."""
    path = fresh_location(spark, "states", *name)
    df.write.mode("errorifexists").parquet(path)
    return path
