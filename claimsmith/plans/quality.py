"""Checks of the claims before a reporting run: what the reports would lose or misplace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.columns import MEDICAL_FORMS, PHARMACY_FORM
from claimsmith.plans.coverage import UNRESOLVED_MEMBER
from claimsmith.session import ensure_checkpoint_dir

SOURCE = ["population_id", "source_description"]
CHECKS = ("repeated", "member", "form", "paid_date", "amount", "no_lines", "other_lines")
_CHECKED = ("claim_id", "empi_id", "form_type", "paid_date", "incurred_from_date", "total_paid_charge", "total_billed_charge",
            "adjudicated_payer_allowed_amount")


def failed_checks(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per claim version with ``failed``, the names of the checks it fails:

    * ``repeated``: it has several rows
    * ``member``: it has no member, or the placeholder for unresolved persons
    * ``form``: its form is none of I, P and Rx
    * ``paid_date``: it has no paid date, or one before it was incurred
    * ``amount``: its paid, billed or allowed amount is missing
    * ``no_lines``: it has no service lines
    * ``other_lines``: its lines all name another member or source
    """
    versions = (claims.groupBy("claim_uid").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*SOURCE, *_CHECKED)).alias("claim"))
                .select("claim_uid", "n", "claim.*"))
    # A claim's set of members and sources is bounded by its lines and combined map-side.
    held = lines.groupBy("population_id", "claim_id").agg(F.collect_set(F.struct("empi_id", "source_description")).alias("held"))
    amounts = [F.col(c).isNull() for c in _CHECKED[-3:]]
    own = F.exists("held", lambda x: (x["empi_id"] == F.col("empi_id")) & (x["source_description"] == F.col("source_description")))
    fails = {
        "repeated": F.col("n") > 1,
        "member": F.col("empi_id").isNull() | (F.col("empi_id") == UNRESOLVED_MEMBER),
        "form": ~F.coalesce(F.col("form_type").isin(*MEDICAL_FORMS, PHARMACY_FORM), F.lit(False)),
        "paid_date": F.col("paid_date").isNull() | (F.col("paid_date") < F.col("incurred_from_date")),
        "amount": amounts[0] | amounts[1] | amounts[2],
        "no_lines": F.col("held").isNull(),
        "other_lines": F.col("held").isNotNull() & ~F.coalesce(own, F.lit(False)),
    }
    return versions.join(held, ["population_id", "claim_id"], "left").select(
        "claim_uid", *SOURCE, F.array_compact(F.array(*(F.when(fails[c], F.lit(c)) for c in CHECKS))).alias("failed"))


def claim_quality_checks(claims: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many claim versions of each source fail each check, and the failing versions themselves,
    which are written to a new location for repair."""
    from claimsmith.sources.sinks import write_state

    spark = claims.sparkSession
    ensure_checkpoint_dir(spark)
    judged = failed_checks(claims, lines).checkpoint(eager=True)
    repairs = spark.read.parquet(write_state(spark, judged.where(F.size("failed") > 0).select("claim_uid", "failed"), "claim_repairs"))
    counts = judged.groupBy(*SOURCE).agg(
        F.count(F.lit(1)).alias("checked_claims"),
        F.array(*(F.struct(F.lit(c).alias("check_name"), F.count_if(F.array_contains("failed", c)).alias("failed_claims"))
                  for c in CHECKS)).alias("checks"))
    return counts.select(*SOURCE, F.explode("checks").alias("check"), "checked_claims").select(
        *SOURCE, "check.check_name", "checked_claims", "check.failed_claims",
        (F.col("check.failed_claims") / F.col("checked_claims")).alias("failed_share")), repairs
