"""Typed run parameters of the jobs, and the standard monthly reporting run.

Every literal that a job depends on (population, source lists, months, clock, labels,
jurisdiction) is an explicit argument; no SQL is assembled from text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the monthly claim metrics and payer report.

    ``population_id=None`` runs every population at once; every join still keeps
    population equal. ``begin`` and ``end`` are inclusive first-of-month dates.
    """
    population_id: str | None
    sources: tuple[str, ...]
    enrollment_sources: tuple[str, ...]
    excluded_plans: tuple[str, ...]
    begin: date
    end: date
    paid_through: date
    claim_statuses: tuple[str, ...]
    now: datetime
    client_schema: str
    platform: str

    def with_population(self, population_id: str | None) -> "ReportParams":
        return replace(self, population_id=population_id)


@dataclass(frozen=True)
class LookbackParams:
    """Parameters of the pharmacy-to-professional look-back check."""
    population_id: str | None
    as_of: date
    rx_years: int = 2
    professional_years: int = 3
    within_days: int = 365


@dataclass(frozen=True)
class MigrationParams:
    """Parameters of the licence-class migration. ``jurisdiction_id=None``: every one."""
    jurisdiction_id: int | None
    now: datetime
    user: str = "migration"
    process_type: str = "ST_LICENSE_CLASS"
    script_name: str = "prod_config_license_class"
    drop_unmapped: bool = False


@dataclass(frozen=True)
class BackfillParams:
    """Parameters of the received-date backfill. ``jurisdiction_id=None``: every one.

    ``on_bad_date='raise'`` fails the run on a malformed chosen legacy date, as the legacy
    procedure did; ``'skip'`` sets such candidates aside. ``all_classes=True`` is the
    corrected reading in which every intended class takes its own legacy table.
    """
    jurisdiction_id: int | None
    now: datetime
    user: str = "backfill"
    process_type: str = "RECEIVED_DATE_BACKFILL"
    on_bad_date: str = "raise"
    all_classes: bool = False


# The standard monthly reporting run for the client population.
STANDARD_REPORT = ReportParams(
    population_id="c4f1a2e8-3b6d-4f0a-8e21-7d9b5c0a1f3e",
    sources=("CLAIMS_COMMERCIAL", "CLAIMS_MEDICAID", "PBM_RX"),
    enrollment_sources=("CLAIMS_COMMERCIAL", "CLAIMS_MEDICAID", "CLAIMS_MEDICARE_ADV", "PBM_RX"),
    excluded_plans=("HOUSEHOLD",),
    begin=date(2020, 1, 1),
    end=date(2021, 12, 31),
    paid_through=date(2022, 3, 31),
    claim_statuses=("A",),
    now=datetime(2022, 1, 15, 12, 0, 0),
    client_schema="client_a",
    platform="PLATFORM_A",
)

STANDARD_LOOKBACK = LookbackParams(population_id=STANDARD_REPORT.population_id,
                                   as_of=date(2021, 12, 31))

STANDARD_MIGRATION = MigrationParams(jurisdiction_id=37, now=STANDARD_REPORT.now)

STANDARD_BACKFILL = BackfillParams(jurisdiction_id=37, now=STANDARD_REPORT.now)
