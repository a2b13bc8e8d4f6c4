"""Small helpers for DataFrames that several operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.session import fresh_location, let_workers_import

BROADCAST_BYTES = 32 << 20


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to a new place in the shared folder and read it from there, so
    that later steps neither repeat its work nor depend on any executor's disk."""
    path = fresh_location(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a saved table for broadcast if its rows, of ``row_bytes`` each, take at most ``limit``
    bytes together; otherwise leave the join to Spark."""
    each = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    return F.broadcast(df) if (df.agg(F.sum(each)).first()[0] or 0) <= limit else df


class Bitmap:
    """The values that a fixed number of bits can't rule out: which of the ``2**bits`` cells are in use."""

    def __init__(self, cells: DataFrame, bits: int):
        """Set the bits of all ``cells`` (one column of numbers). They are set in Spark, in blocks of
        4 KB, and only these come to the driver."""
        place = F.col(cells.columns[0]) + 1
        blocks = cells.groupBy(F.bitmap_bucket_number(place).alias("block")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        self.used = np.zeros((max(1, 1 << max(0, bits - 15)), 4096), dtype=np.uint8)
        for row in blocks:
            self.used[row.block - 1] = np.frombuffer(row.bits, dtype=np.uint8)
        self.used = self.used.ravel()

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        return (self.used[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan an input table, and let local Python workers import the package."""
    let_workers_import(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``: the CRC-32 of its id as text, so that it stays the
    same whatever else is in the table."""
    return F.crc32(F.col(id_col).cast("string")) % folds
