"""Set-based table changes.

Each operator maps a table state to a new state (or to the rows that would change). None
of them updates in place: writing the result is a separate step (``claimsmith.sources``).
They carry no domain knowledge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.session import ensure_checkpoint_dir

MATCHED = "__matched"


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_from(target: DataFrame, source: DataFrame, keys: list[str],
                assignments: Mapping[str, str], condition: Column | None = None) -> DataFrame:
    """``UPDATE target SET t = source.s FROM source WHERE keys are equal [AND condition]``.

    Matched rows are overwritten even with NULL; unmatched rows keep their values. NULL
    keys never match. A key with source rows that disagree raises an error when the plan
    runs (exact duplicate source rows are fine). Columns keep the target's types.
    """
    types = dict(target.dtypes)
    new = {t: f"__new_{t}" for t in assignments}
    src = source.select(*keys, *[F.col(s).alias(new[t]) for t, s in assignments.items()])
    values = [new[t] for t in assignments]
    # One aggregation, map-side combined: a key's source rows agree exactly when the least
    # and greatest of their value tuples are equal (NULL-safe).
    version = F.struct(*values)
    src = (src.groupBy(*keys)
           .agg(F.min(version).alias("__lo"), F.max(version).alias("__hi"))
           .withColumn(MATCHED, F.when(~F.col("__lo").eqNullSafe(F.col("__hi")), F.raise_error(
               F.lit("update_from: conflicting source rows for one key"))).otherwise(F.lit(True)))
           .select(*keys, *[F.col(f"__lo.{v}").alias(v) for v in values], MATCHED))
    joined = target.join(src, keys, "left")
    hit = F.col(MATCHED).isNotNull()
    if condition is not None:
        hit = hit & condition
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(hit, F.col(new[c]).cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, object]) -> DataFrame:
    """``UPDATE target SET ... WHERE condition``; every assignment sees the old row."""
    types = dict(target.dtypes)
    return target.withColumns({
        c: F.when(condition, _as_col(v).cast(types[c])).otherwise(F.col(c))
        for c, v in assignments.items()})


def fill_missing(target: DataFrame, candidates: DataFrame, key: str, column: str,
                 value: str, stamps: Mapping[str, object] | None = None,
                 changed_flag: str | None = None) -> DataFrame:
    """Fill NULL ``target.column`` from the earliest candidate ``value`` of the same key.

    Only NULLs are filled, so a rerun changes nothing. ``stamps`` are columns set on the
    changed rows only (audit values). ``changed_flag`` names an optional output flag.
    """
    types = dict(target.dtypes)
    best = (candidates.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.min(value).alias("__fill")))
    joined = target.join(best, key, "left")
    changed = F.col(column).isNull() & F.col("__fill").isNotNull()
    out = []
    for c in target.columns:
        if c == column:
            out.append(F.when(changed, F.col("__fill").cast(types[c])).otherwise(F.col(c)).alias(c))
        elif stamps and c in stamps:
            out.append(F.when(changed, _as_col(stamps[c]).cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    if changed_flag:
        out.append(changed.alias(changed_flag))
    return joined.select(*out)


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Append the rows whose key is absent from the target as it stands (NULL keys never
    match, so they are always appended)."""
    new = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def first_seen(states: list[DataFrame], key: str, column: str) -> DataFrame:
    """The last of several states of a table, with the index of the first state that holds each row's
    ``key`` in ``column``. Keys are unique within a state and not NULL."""
    seen = reduce(DataFrame.unionAll, [state.select(key, F.lit(i).alias(column)) for i, state in enumerate(states)])
    return states[-1].join(seen.groupBy(key).agg(F.min(column).alias(column)), key).select(*states[-1].columns, column)


def assign_ids(df: DataFrame, column: str, first_id: int | Column,
               order_by: Iterable[str | Column], partitions: int | None = None) -> DataFrame:
    """Give each row a unique id ``first_id, first_id + 1, ...`` in ``order_by`` order.

    Distributed: rows are range-partitioned on the order and sorted within partitions;
    the result is checkpointed so the sampled boundaries and row order stay fixed if a
    task is recomputed. Each row's id is its partition's offset (the cumulative counts of
    the earlier partitions, one small row per partition) plus its position in the partition.
    ``order_by`` should be a total order; ties get distinct ids in an arbitrary order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = (df.repartitionByRange(n, *[o.asc_nulls_first() for o in order])
               .sortWithinPartitions(*[o.asc_nulls_first() for o in order])
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__pos", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__p0"))
    offsets = counts.select(
        "__pid", "__p0",
        (F.sum("__n").over(_all_partitions_window()) - F.col("__n")).alias("__offset"))
    base = _as_col(first_id).cast("long")
    with_ids = (ordered.join(F.broadcast(offsets), "__pid")
                .withColumn(column, base + F.col("__offset") + (F.col("__pos") - F.col("__p0"))))
    return with_ids.drop("__pid", "__pos", "__p0", "__offset")


def _all_partitions_window():
    from pyspark.sql import Window
    # One row per partition of the input: a window over them runs in one task but its
    # size is the partition count, not the data size.
    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preview_changes(before: DataFrame, after: DataFrame, key: list[str],
                    kind: str = "change_kind") -> DataFrame:
    """Rows of ``after`` that are new ('insert') or differ from ``before`` ('update').

    Columns are compared NULL-safely; rows left equal are absent.
    """
    cols = [c for c in after.columns if c not in key]
    b = before.select(*key, *[F.col(c).alias(f"__old_{c}") for c in cols],
                      F.lit(True).alias("__present"))
    j = after.join(b, key, "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    k = F.when(F.col("__present").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return (j.withColumn(kind, k).where(F.col(kind).isNotNull())
            .select(kind, *after.columns))
