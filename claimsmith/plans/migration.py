"""Licence-class migration: add the licence classes a jurisdiction lacks, taken from the
legacy licence-type codes, relabel its temporary class, and log the run.

Semantics kept from the legacy migration:

* Codes map through a fixed crosswalk; an unmapped code gives a NULL class, which never
  equals an existing class and is therefore inserted again on every run
  (``drop_unmapped=True`` leaves those rows out, making reruns idempotent).
* One class can give several rows, one per distinct description and active flag.
* The temporary class ``TMP`` is relabelled 'Temp Prod', new rows included; audit
  columns of relabelled existing rows are untouched.
* A dry run writes nothing (the legacy migration still inserted and only skipped the commit).

Scale design: candidates are grouped once; the per-jurisdiction variant finds the
classes each jurisdiction lacks from nine membership flags per jurisdiction (the crosswalk
can only produce nine classes, plus the NULL class), exploded and equi-joined on the
class with a NULL-safe key, so no cross join is formed. New ids come from the distributed
``assign_ids`` operator.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.licensing import (
    LICENSE_TYPE_DOMAIN, MAPPED_CLASSES, TEMPORARY_CLASS, TEMPORARY_DESCRIPTION, active_flag,
    license_class_description, license_class_of, run_log_message,
)
from claimsmith.operators.changes import assign_ids, first_seen, preview_changes, update_where
from claimsmith.params import MigrationParams
from claimsmith.sources.schemas import LICENSE_CLASS, MIGRATION_LOG

GROUP = ["license_class", "license_class_desc", "isactive"]


def license_type_crosswalk(legacy_code: DataFrame) -> DataFrame:
    """Licence-type code rows with their class and active flag (exact copies stay)."""
    return (legacy_code.where(F.col("cddmn_name") == F.lit(LICENSE_TYPE_DOMAIN))
            .select("ddval_cd", "long_dscr", "beg_dte", "end_dte",
                    license_class_of("ddval_cd").alias("license_class"),
                    active_flag("end_dte").alias("isactive")))


def license_description_cleanup(legacy_code: DataFrame) -> DataFrame:
    """One row per distinct legacy description with its derived class description."""
    return (legacy_code.where(F.col("cddmn_name") == F.lit(LICENSE_TYPE_DOMAIN))
            .select("long_dscr").distinct()
            .select("long_dscr", license_class_description("long_dscr").alias("license_class_desc")))


def _described(legacy_code: DataFrame) -> DataFrame:
    return license_type_crosswalk(legacy_code).withColumn(
        "license_class_desc", license_class_description("long_dscr"))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.min("beg_dte").alias("eff_date"),
                                    F.max("end_dte").alias("term_date"))


def license_class_candidates(legacy_code: DataFrame, license_class: DataFrame,
                             jurisdiction_id: int) -> DataFrame:
    """Classes the jurisdiction lacks, merged per class, description and active flag."""
    held = (license_class.where(F.col("jurisdiction_id") == F.lit(jurisdiction_id))
            .select(F.col("license_class").alias("held_class")))
    rows = _described(legacy_code)
    lacking = rows.join(held, rows["license_class"] == held["held_class"], "left_anti")
    return _grouped(lacking).select(*GROUP, "eff_date", "term_date")


def _lacking_classes(license_class: DataFrame, include_unmapped: bool) -> DataFrame:
    """(jurisdiction_id, license_class) for each mapped class a jurisdiction does not hold,
    plus a NULL class row per jurisdiction when ``include_unmapped``."""
    flags = license_class.groupBy("jurisdiction_id").agg(
        *[F.max(F.col("license_class") == F.lit(c)).alias(f"held_{i}")
          for i, c in enumerate(MAPPED_CLASSES)])
    entries = [F.struct(F.lit(c).alias("cls"), F.col(f"held_{i}").alias("held"))
               for i, c in enumerate(MAPPED_CLASSES)]
    if include_unmapped:
        entries.append(F.struct(F.lit(None).cast("string").alias("cls"),
                                F.lit(False).alias("held")))
    missing = F.filter(F.array(*entries), lambda e: ~e["held"])
    return flags.select("jurisdiction_id",
                        F.explode(F.transform(missing, lambda e: e["cls"])).alias("license_class"))


def license_class_candidates_by_jurisdiction(legacy_code: DataFrame,
                                             license_class: DataFrame) -> DataFrame:
    """Candidates of every jurisdiction present in ``license_class``."""
    groups = _grouped(_described(legacy_code))
    lacking = _lacking_classes(license_class, include_unmapped=True).withColumnRenamed(
        "license_class", "lacking_class")
    j = lacking.join(groups, lacking["lacking_class"].eqNullSafe(groups["license_class"]))
    return j.select("jurisdiction_id", *GROUP, "eff_date", "term_date")


def license_class_gaps_by_jurisdiction(legacy_code: DataFrame, license_class: DataFrame) -> DataFrame:
    """Mapped classes found in the legacy codes that each jurisdiction does not yet have."""
    code_rows = (license_type_crosswalk(legacy_code).where(F.col("license_class").isNotNull())
                 .groupBy("license_class").agg(F.count(F.lit(1)).alias("code_rows")))
    lacking = _lacking_classes(license_class, include_unmapped=False)
    return lacking.join(code_rows, "license_class").select(
        "jurisdiction_id", "license_class", F.col("code_rows").cast("long"))


def _new_rows(candidates: DataFrame, p: MigrationParams) -> DataFrame:
    """Candidates expanded to full licence-class rows, without ids yet."""
    jurisdiction = (F.col("jurisdiction_id") if "jurisdiction_id" in candidates.columns
                    else F.lit(p.jurisdiction_id))
    desc = F.when(F.col("license_class") == F.lit(TEMPORARY_CLASS),
                  F.lit(TEMPORARY_DESCRIPTION)).otherwise(F.col("license_class_desc"))
    now = F.lit(p.now).cast("timestamp_ntz")
    return candidates.select(
        F.lit(None).cast("long").alias("license_class_id"),
        jurisdiction.cast("long").alias("jurisdiction_id"),
        "license_class", desc.alias("license_class_desc"), "isactive",
        F.col("eff_date").alias("effective_date"), F.col("term_date").alias("termination_date"),
        F.lit(p.user).alias("user_created"), now.alias("date_created"),
        F.lit(p.user).alias("user_last_modified"), now.alias("date_last_modified"),
        F.lit(p.process_type).alias("process_type"), F.lit(0).cast("long").alias("version_ol"))


def _candidates(legacy_code: DataFrame, license_class: DataFrame, p: MigrationParams) -> DataFrame:
    if p.jurisdiction_id is None:
        c = license_class_candidates_by_jurisdiction(legacy_code, license_class)
    else:
        c = license_class_candidates(legacy_code, license_class, p.jurisdiction_id)
    if p.drop_unmapped:
        c = c.where(F.col("license_class").isNotNull())
    return c


def _relabel_condition(p: MigrationParams):
    cond = F.col("license_class") == F.lit(TEMPORARY_CLASS)
    if p.jurisdiction_id is not None:
        cond = cond & (F.col("jurisdiction_id") == F.lit(p.jurisdiction_id))
    return cond


def relabel_temporary_class(license_class: DataFrame, p: MigrationParams) -> DataFrame:
    """Set the temporary class's description to 'Temp Prod'; audit columns untouched."""
    return update_where(license_class, _relabel_condition(p),
                        {"license_class_desc": TEMPORARY_DESCRIPTION})


def migrated_license_classes(legacy_code: DataFrame, license_class: DataFrame,
                             p: MigrationParams, first_id: int) -> DataFrame:
    """The whole licence-class table after the run (new rows get ids from ``first_id``)."""
    new = _new_rows(_candidates(legacy_code, license_class, p), p)
    new = assign_ids(new.drop("license_class_id"), "license_class_id", first_id,
                     ["jurisdiction_id", "license_class", "license_class_desc", "isactive",
                      "effective_date", "termination_date"])
    existing = relabel_temporary_class(license_class, p)
    return existing.unionByName(new.select(*LICENSE_CLASS.fieldNames()))


def migration_preview(legacy_code: DataFrame, license_class: DataFrame,
                      p: MigrationParams) -> DataFrame:
    """Rows the migration would insert (without ids) or change; nothing is written."""
    inserts = (_new_rows(_candidates(legacy_code, license_class, p), p)
               .select(F.lit("insert").alias("change_kind"), *LICENSE_CLASS.fieldNames()))
    updates = preview_changes(license_class, relabel_temporary_class(license_class, p),
                              ["license_class_id"])
    return inserts.unionByName(updates.select("change_kind", *LICENSE_CLASS.fieldNames()))


def migration_log_rows(jurisdictions: DataFrame, p: MigrationParams, activity: str,
                       first_id: int) -> DataFrame:
    """Log rows of one activity ('START' or 'END') for each jurisdiction of the run."""
    rows = jurisdictions.select(
        F.col("jurisdiction_id").cast("long"), F.lit(p.script_name).alias("script_name"),
        F.lit(p.now).cast("timestamp_ntz").alias("script_timestamp"),
        F.lit(activity).alias("activity"), F.lit(None).cast("string").alias("process_type"),
        F.lit(0).cast("long").alias("version_ol"))
    with_ids = assign_ids(rows, "migration_log_id", first_id, ["jurisdiction_id"])
    return with_ids.select(*MIGRATION_LOG.fieldNames())


def dry_run_messages(jurisdictions: DataFrame, p: MigrationParams) -> DataFrame:
    """What a dry run reports in place of its START and END log rows: one message per
    jurisdiction and activity, stamped with the run's clock. Nothing is written."""
    at = F.lit(p.now).cast("timestamp_ntz")
    return jurisdictions.select(
        F.col("jurisdiction_id").cast("long"),
        F.explode(F.array(F.lit("START"), F.lit("END"))).alias("activity")).select(
        "jurisdiction_id", "activity", run_log_message("activity", at).alias("message"))


def _max_or(df: DataFrame | None, column: str, default: int) -> int:
    if df is None:
        return default
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)


def run_migration(legacy_code: DataFrame, license_class: DataFrame, p: MigrationParams,
                  log_path: str) -> tuple[DataFrame, DataFrame]:
    """Run the migration: append START, write the new table state to a fresh location,
    append END. Returns (new table state as written, this run's log rows as appended).

    END is appended only after the state is written, so a failed run leaves at most START.
    """
    from claimsmith.sources.sinks import append, read_if_exists, read_table, write_state

    spark = license_class.sparkSession
    log = read_if_exists(spark, log_path, MIGRATION_LOG)
    first_log_id = _max_or(log, "migration_log_id", 0) + 1
    if p.jurisdiction_id is None:
        jurisdictions = license_class.select("jurisdiction_id").distinct()
    else:
        jurisdictions = spark.range(1).select(F.lit(p.jurisdiction_id).cast("long")
                                              .alias("jurisdiction_id"))
    n = jurisdictions.count()
    append(migration_log_rows(jurisdictions, p, "START", first_log_id), log_path)
    first_id = _max_or(license_class, "license_class_id", 0) + 1
    state_path = write_state(spark, migrated_license_classes(legacy_code, license_class, p, first_id),
                             "license_class")
    append(migration_log_rows(jurisdictions, p, "END", first_log_id + n), log_path)
    this_run = read_table(spark, log_path, MIGRATION_LOG).where(
        F.col("migration_log_id").between(first_log_id, first_log_id + 2 * n - 1))
    return read_table(spark, state_path, LICENSE_CLASS), this_run


def run_migration_again(legacy_code: DataFrame, license_class: DataFrame, p: MigrationParams, later: datetime,
                        log_path: str) -> DataFrame:
    """Run the migration, then once more ``later`` over the state that the first run wrote. Return the
    final state with ``added_by_run``: 0 for older rows, else the run that inserted the row."""
    first, _ = run_migration(legacy_code, license_class, p, log_path)
    second, _ = run_migration(legacy_code, first, replace(p, now=later), log_path)
    return first_seen([license_class, first, second], "license_class_id", "added_by_run")


# Plain-SQL statements of the migrated licence-class table (jurisdiction 37, the run clock
# 2022-01-15 12:00:00), used to cross-check the migration. New rows carry a NULL id here:
# their ids are drawn at run time and are checked separately (unique, above every old id).
_NEW_ROW_VALUES = """'migration' AS user_created, TIMESTAMP '2022-01-15 12:00:00' AS date_created,
       'migration' AS user_last_modified, TIMESTAMP '2022-01-15 12:00:00' AS date_last_modified,
       'ST_LICENSE_CLASS' AS process_type, CAST(0 AS BIGINT) AS version_ol"""

_OLD_ROWS = """SELECT license_class_id, jurisdiction_id, license_class,
       CASE WHEN license_class = 'TMP' AND {relabelled} THEN 'Temp Prod'
            ELSE license_class_desc END AS license_class_desc,
       isactive, effective_date, termination_date, user_created, date_created,
       user_last_modified, date_last_modified, process_type, version_ol
FROM license_class"""

_NEW_ROWS = """SELECT CAST(NULL AS BIGINT), CAST({jurisdiction} AS BIGINT), license_class,
       CASE WHEN license_class = 'TMP' THEN 'Temp Prod' ELSE license_class_desc END,
       isactive, eff_date, term_date,
       """ + _NEW_ROW_VALUES + """
FROM cand"""

LICENSE_CLASS_AFTER_MIGRATION_SQL = (
    "WITH cand AS (\n<<license_class_candidates>>\n)\n"
    + _OLD_ROWS.format(relabelled="jurisdiction_id = 37") + "\nUNION ALL\n"
    + _NEW_ROWS.format(jurisdiction="37"))

LICENSE_CLASS_AFTER_MAPPED_MIGRATION_SQL = (
    "WITH cand AS (\nSELECT * FROM (\n<<license_class_candidates>>\n) c"
    " WHERE license_class IS NOT NULL\n)\n"
    + _OLD_ROWS.format(relabelled="jurisdiction_id = 37") + "\nUNION ALL\n"
    + _NEW_ROWS.format(jurisdiction="37"))

LICENSE_CLASS_AFTER_MIGRATION_ALL_JURISDICTIONS_SQL = """WITH x AS (
<<license_type_crosswalk>>
), d AS (
<<license_description_cleanup>>
), j AS (
    SELECT DISTINCT jurisdiction_id FROM license_class
), cand AS (
    SELECT j.jurisdiction_id, x.license_class, d.license_class_desc, x.isactive,
           min(x.beg_dte) AS eff_date, max(x.end_dte) AS term_date
    FROM j, x LEFT JOIN d ON d.long_dscr IS NOT DISTINCT FROM x.long_dscr
    WHERE NOT EXISTS (SELECT 1 FROM license_class lc
                      WHERE lc.jurisdiction_id = j.jurisdiction_id
                        AND lc.license_class = x.license_class)
    GROUP BY 1, 2, 3, 4
)
""" + _OLD_ROWS.format(relabelled="true") + "\nUNION ALL\n" + _NEW_ROWS.format(
    jurisdiction="jurisdiction_id")

# The table after a second run, a day later: the classes of the first run are all held by then, and
# only the rows without a class come again.
LICENSE_CLASS_AFTER_SECOND_MIGRATION_SQL = (
    "WITH cand AS (\n<<license_class_candidates>>\n), once AS (\n"
    + _OLD_ROWS.format(relabelled="jurisdiction_id = 37") + "\nUNION ALL\n" + _NEW_ROWS.format(jurisdiction="37")
    + """
)
SELECT *, CASE WHEN license_class_id IS NULL THEN 1 ELSE 0 END AS added_by_run FROM once
UNION ALL
SELECT * REPLACE (date_created + INTERVAL 1 DAY AS date_created, date_last_modified + INTERVAL 1 DAY AS date_last_modified), 2
FROM once WHERE license_class_id IS NULL AND license_class IS NULL""")
