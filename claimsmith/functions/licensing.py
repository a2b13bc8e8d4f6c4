"""Column expressions of the licensing jobs: code crosswalk, description cleanup, dates."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsmith.functions.columns import col

LICENSE_TYPE_DOMAIN = "LIC_TYPE_CD"

# Legacy licence-type code -> licence class, as the legacy crosswalk lists them.
LICENSE_TYPE_CROSSWALK = {
    "BANR": "BB", "AJ": "ADJ", "BA": "BB", "AJDHS": "ADJ", "RPRDCR": "PRO", "NPRDCR": "PRO",
    "RPAJ": "PAD", "NPAJ": "PAD", "TRPRDCR": "TMP", "RSL": "SLB", "NSL": "SLB",
    "LSEB": "LSB", "LSEP": "LSP", "MGA": "MGA",
}

# The licence classes the crosswalk can produce, in first-appearance order.
MAPPED_CLASSES = tuple(dict.fromkeys(LICENSE_TYPE_CROSSWALK.values()))

TEMPORARY_CLASS = "TMP"
TEMPORARY_DESCRIPTION = "Temp Prod"
ADJUSTER_DESIGNATE = "Ind Adjust - Designate"
ADJUSTER_DESCRIPTION = "Adjust"
UNKNOWN_DATE = "00000000"


def license_class_of(code: str | Column) -> Column:
    """Licence class of a legacy code: exact, case-sensitive lookup of the trimmed code."""
    mapping = F.create_map(*[F.lit(v) for v in chain.from_iterable(LICENSE_TYPE_CROSSWALK.items())])
    return F.try_element_at(mapping, F.trim(col(code)))


def active_flag(end_date: str | Column) -> Column:
    """'Y' for an open-ended code (NULL end date), else 'N'."""
    return F.when(col(end_date).isNull(), F.lit("Y")).otherwise(F.lit("N"))


def license_class_description(long_dscr: str | Column) -> Column:
    """Class description derived from a legacy description.

    The adjuster-designate code becomes 'Adjust'. Otherwise: trim, drop the first word
    (the leading run of non-blank characters), trim again, and delete every ' Individual'.
    An empty result is NULL, as an empty string is NULL in the legacy database.
    """
    trimmed = F.trim(col(long_dscr))
    without_first_word = F.trim(F.regexp_replace(trimmed, r"^\S*", ""))
    cleaned = F.regexp_replace(without_first_word, " Individual", "")
    return (F.when(trimmed == F.lit(ADJUSTER_DESIGNATE), F.lit(ADJUSTER_DESCRIPTION))
             .otherwise(F.nullif(cleaned, F.lit(""))))


def parse_legacy_date(raw: str | Column) -> Column:
    """``yyyyMMdd`` text to a date: NULL unless exactly eight ASCII digits forming a real day."""
    raw = col(raw)
    return F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))


def legacy_date_kind(raw: str | Column) -> Column:
    """'valid', 'unknown' (the all-zero sentinel), 'missing' (NULL) or 'malformed'."""
    raw = col(raw)
    return (F.when(raw.isNull(), F.lit("missing"))
             .when(raw == F.lit(UNKNOWN_DATE), F.lit("unknown"))
             .when(parse_legacy_date(raw).isNotNull(), F.lit("valid"))
             .otherwise(F.lit("malformed")))


def offers_date(raw: str | Column) -> Column:
    """A legacy value that names some date: neither NULL nor the unknown sentinel."""
    raw = col(raw)
    return raw.isNotNull() & (raw != F.lit(UNKNOWN_DATE))


def run_log_message(activity: str | Column, at: str | Column) -> Column:
    """The line a dry run reports instead of a log row: ``'<activity> >> MM/dd/yy HH:mm:ss.SSS'``."""
    return F.concat(col(activity), F.lit(" >> "), F.date_format(col(at), "MM/dd/yy HH:mm:ss.SSS"))
