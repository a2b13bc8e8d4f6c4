"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.sources.sinks import write_state


def _stored(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_state(spark, df, "components"))


def _order(node: str, turn: int) -> Column:
    """What nodes are compared by: their ids first, then another random order in every round."""
    return F.struct((F.xxhash64(node, F.lit(turn)) if turn else F.lit(0).cast("long")).alias("rank"), F.col(node).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id in ``links`` (two columns of ids, in either
    direction, repeats allowed; links of an id with itself or with NULL don't count); ``component``
    is the least id reachable.

    Each round merges every id into the first of itself and its partners, and goes on with the links
    between what is left. The first round goes by id, which settles stars around a least id at once.
    Later ones use a new random order each time, so even a chain sorted by id is about halved: a chain
    of 1000 ids takes about ten rounds. Every round's result is stored, so plans stay short, and no
    id's partners are ever gathered in one place.
    """
    a, b = links.columns
    both = F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(b).alias("a"), F.col(a).alias("b")))
    links = _stored(links.select(F.explode(both).alias("link")).select("link.*").where("a <> b").distinct())
    merges: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(merges)
        first = F.least(F.min(_order("b", turn)), _order("a", turn)).getField("id")
        into = _stored(links.groupBy("a").agg(first.alias("into")))
        merges.append(into)
        links = _stored(links.join(into, "a").select(F.col("into").alias("x"), F.col("b").alias("a")).join(into, "a")
                        .select(F.col("x").alias("a"), F.col("into").alias("b")).where("a <> b").distinct())
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = merges.pop().select(F.col("a").alias("id"), F.col("into").alias("root"))
    while merges:  # ids merged earlier follow where their partner went later
        later = found.select(F.col("id").alias("into"), "root")
        found = _stored(merges.pop().join(later, "into", "left").select(F.col("a").alias("id"), F.coalesce("root", "into").alias("root")))
    least = found.groupBy("root").agg(F.min("id").alias("component"))
    return _stored(found.join(least, "root").select("id", "component"))
