"""One monthly reporting run: the claim metrics snapshot, then the payer report on it.

Every snapshot is written to a folder of its own, partitioned by ``population_id``, and is never
changed afterwards. Only when it is complete does a row in the table's commit log name it, together
with the run (a digest of its parameters) and the identity of the input files. So

* a run for one population leaves the snapshots of all others alone; its own replaces the earlier
  one, because readers take the latest that the log names for the population;
* a stopped run leaves a folder that no row names, and is redone;
* a rerun goes straight to the payer report if the log has the same run over the same files. Input
  that has changed since is computed anew.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from claimsmith.params import ReportParams
from claimsmith.session import file_listing, fresh_location, location
from claimsmith.sources.schemas import CLAIM_METRICS, PAYER_METRICS
from claimsmith.sources.sinks import append, read_if_exists, read_table, write_snapshot
from claimsmith.sources.tables import table_path

WAREHOUSE = "warehouse"
#: The tables whose files identify the input of a claim metrics run.
CLAIM_INPUTS = ("ph_f_claim", "ph_f_claim_detail", "di_pr_member_months", "ph_f_cms_member_info")
COMMITS = "population string, run string, inputs string, path string, committed_at timestamp"


def run_key(p: ReportParams) -> str:
    """A digest of every parameter, so that a run with other months, sources or plans is another run."""
    return hashlib.sha1(repr(sorted(asdict(p).items())).encode()).hexdigest()


def dataset_namespace(tables_dir: str) -> str:
    """A short stable name for an input folder, so results of different datasets never
    share a warehouse table or a commit log."""
    return "ds_" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def input_identity(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and change times of the files behind the claim metrics."""
    files = [f for name in CLAIM_INPUTS for f in file_listing(spark, table_path(tables_dir, name))]
    return hashlib.sha1(repr(files).encode()).hexdigest()


def _log(spark: SparkSession, table: str, namespace: str) -> str:
    return location(spark, WAREHOUSE, namespace, table, "commits")


def _latest(spark: SparkSession, table: str, namespace: str, **wanted: str) -> str | None:
    """The folder of the latest committed snapshot with the ``wanted`` values, if any."""
    schema = spark.createDataFrame([], COMMITS).schema
    log = read_if_exists(spark, _log(spark, table, namespace), schema)
    if log is None:
        return None
    for name, value in wanted.items():
        log = log.where(log[name] == value)
    row = log.orderBy(log.committed_at.desc()).first()
    return row and row.path


def store_snapshot(spark: SparkSession, df: DataFrame, table: str, p: ReportParams,
                   namespace: str, inputs: str = "", schema=CLAIM_METRICS) -> DataFrame:
    """Write ``df`` as the snapshot of this run, commit it, and return it as written."""
    path = fresh_location(spark, WAREHOUSE, namespace, table, "snapshots")
    write_snapshot(df, path)
    row = (p.population_id or "all", run_key(p), inputs, path, datetime.now(timezone.utc))
    append(spark.createDataFrame([row], COMMITS).coalesce(1), _log(spark, table, namespace))
    return read_table(spark, path, schema)


def current_snapshot(spark: SparkSession, table: str, p: ReportParams, namespace: str,
                     schema=CLAIM_METRICS) -> DataFrame | None:
    """The latest committed snapshot of the run's population, if there is one."""
    path = _latest(spark, table, namespace, population=p.population_id or "all")
    return read_table(spark, path, schema) if path else None


def claim_snapshot(spark: SparkSession, table: str, p: ReportParams, namespace: str, inputs: str,
                   compute) -> DataFrame:
    """The committed claim snapshot of this run over these inputs, computed and written first if
    there is none. ``compute`` is a zero-argument function returning the claim metrics."""
    path = _latest(spark, table, namespace, run=run_key(p), inputs=inputs)
    if path:
        return read_table(spark, path, CLAIM_METRICS)
    return store_snapshot(spark, compute(), table, p, namespace, inputs)


def store_report(spark: SparkSession, report: DataFrame, table: str, p: ReportParams,
                 namespace: str, inputs: str = "") -> DataFrame:
    return store_snapshot(spark, report, table, p, namespace, inputs, PAYER_METRICS)
