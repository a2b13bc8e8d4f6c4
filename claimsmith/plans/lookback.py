"""Pharmacy-to-professional look-back check.

For each pharmacy (Rx) claim of the last ``rx_years`` years, look back at the same member's
professional claims of the last ``professional_years`` years (same population and source)
and classify the gaps in days: within a year, earlier than that, or no professional claim.

Scale design: the naive plan joins every Rx claim with every professional claim of the
member, which explodes for members with many claims (and the placeholder member holds a
tenth of all claims). Instead the professional side is reduced to one row per member key
holding the sorted distinct claim days with their claim counts, and the Rx side to one row
per member key and day holding the number of Rx claims that day. Both are bounded by the
window lengths (at most ``366 * professional_years + 1`` professional days and
``366 * rx_years + 1`` Rx days per member key), whatever the claim volume. Each Rx day joins
its member's single profile row (many-to-one) and evaluates its gaps with array functions in
the JVM; the result is weighed by the day's Rx claim count. A member's work is therefore
bounded by the window lengths, however many claims it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.columns import PHARMACY_FORM, PROFESSIONAL_FORM, rounded_ratio
from claimsmith.params import LookbackParams

MEMBER_KEY = ["empi_id", "population_id", "source_description"]
CLAIM_COLUMNS = ["source_description", "population_id", "claim_uid", "form_type", "empi_id"]


def claims_in_window(claims: DataFrame, form_type: str, years: int, population_id: str | None,
                     as_of, date_alias: str) -> DataFrame:
    """Distinct claims of one form type incurred in the ``years`` up to ``as_of`` (inclusive).

    Every status is kept, denied included. The start is ``as_of`` minus ``12 * years``
    calendar months (29 February clamps to the 28th).
    """
    start = F.add_months(F.lit(as_of), -12 * years)
    cond = (F.col("form_type") == F.lit(form_type)) & \
        F.col("incurred_from_date").between(start, F.lit(as_of))
    if population_id is not None:
        cond = cond & (F.col("population_id") == F.lit(population_id))
    return (claims.where(cond)
            .select(*CLAIM_COLUMNS, F.col("incurred_from_date").alias(date_alias))
            .distinct())


def rx_claims_in_window(claims: DataFrame, p: LookbackParams) -> DataFrame:
    return claims_in_window(claims, PHARMACY_FORM, p.rx_years, p.population_id, p.as_of,
                            "rx_incurred_from_date")


def professional_claims_in_window(claims: DataFrame, p: LookbackParams) -> DataFrame:
    return claims_in_window(claims, PROFESSIONAL_FORM, p.professional_years, p.population_id,
                            p.as_of, "p_incurred_from_date")


def professional_day_profile(professional: DataFrame) -> DataFrame:
    """One row per member key: ``p_days`` = sorted array of (day, claims that day).

    Rows with a NULL key are dropped: an equality join never matches them.
    """
    keyed = professional.where(F.col("empi_id").isNotNull() &
                               F.col("population_id").isNotNull() &
                               F.col("source_description").isNotNull())
    per_day = (keyed.groupBy(*MEMBER_KEY, F.col("p_incurred_from_date").alias("day"))
               .agg(F.count("claim_uid").alias("n")))
    return (per_day.groupBy(*MEMBER_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("day", "n"))).alias("p_days")))


def _prior_days(rx_date: Column) -> Column:
    """Profile entries on or before the Rx date (gap >= 0)."""
    return F.filter(F.col("p_days"), lambda x: x["day"] <= rx_date)


def lookback_gaps(rx: DataFrame, professional: DataFrame) -> DataFrame:
    """One row per Rx claim and distinct day gap >= 0, with the professional claims at it.

    An Rx claim without any professional claim of its member key gets one row with a NULL
    gap and count 0; one whose professional claims are all later gets no row.

    Gaps are worked out once per member key and Rx day. The claims join them on the day too, so
    those of one member spread over as many keys as the member has Rx days.
    """
    rx_date, day_key = F.col("rx_incurred_from_date"), [*MEMBER_KEY, "rx_incurred_from_date"]
    gaps = F.transform(_prior_days(rx_date), lambda x: F.struct(
        F.datediff(rx_date, x["day"]).alias("date_diff"), x["n"].alias("p_claim_count")))
    none = F.array(F.struct(F.lit(None).cast("int").alias("date_diff"),
                            F.lit(0).cast("long").alias("p_claim_count")))
    days = (rx.select(*day_key).distinct()
            .join(professional_day_profile(professional), MEMBER_KEY)
            .select(*day_key, gaps.alias("gaps")))
    return (rx.join(days, day_key, "left")
            .select("source_description", "population_id", F.col("claim_uid").alias("rx_claim"),
                    "empi_id", "rx_incurred_from_date",
                    F.explode(F.coalesce("gaps", none)).alias("g"))
            .select("source_description", "population_id", "rx_claim", "empi_id",
                    "rx_incurred_from_date", F.col("g.date_diff").alias("date_diff"),
                    F.col("g.p_claim_count").alias("p_claim_count")))


def rx_day_counts(rx: DataFrame) -> DataFrame:
    """Per member key and Rx day: the number of distinct Rx claim rows (NULL keys kept)."""
    return (rx.groupBy(*MEMBER_KEY, "rx_incurred_from_date")
            .agg(F.count(F.lit(1)).alias("rx_claims")))


def day_bucket_counts(rx: DataFrame, professional: DataFrame, within_days: int = 365) -> DataFrame:
    """Per member key and Rx day, the gap rows one Rx claim of that day has in each bucket.

    ``within`` = distinct gaps in [0, within_days]; ``beyond`` = distinct gaps over it;
    ``none`` = 1 when the member key has no professional claim at all; ``last_p_date`` = the
    latest professional day on or before the Rx day. ``rx_claims`` is the day's claim count.
    """
    return buckets_of_days(rx_day_counts(rx), professional_day_profile(professional), within_days)


def buckets_of_days(rx_days: DataFrame, profiles: DataFrame, within_days: int = 365) -> DataFrame:
    """Bucket counts of Rx days (member key, ``rx_incurred_from_date``, ``rx_claims``) against
    member profiles (member key, ``p_days``: sorted array of (day, n))."""
    rx_date = F.col("rx_incurred_from_date")
    prior = _prior_days(rx_date)
    within = F.size(F.filter(prior, lambda x: F.datediff(rx_date, x["day"]) <= within_days))
    beyond = F.size(F.filter(prior, lambda x: F.datediff(rx_date, x["day"]) > within_days))
    has_profile = F.col("p_days").isNotNull()
    return (rx_days.join(profiles, MEMBER_KEY, "left")
            .select(*MEMBER_KEY, "rx_incurred_from_date", "rx_claims",
                    F.when(has_profile, within).otherwise(0).cast("long").alias("within"),
                    F.when(has_profile, beyond).otherwise(0).cast("long").alias("beyond"),
                    F.when(has_profile, 0).otherwise(1).cast("long").alias("none"),
                    F.when(has_profile, F.array_max(F.transform(prior, lambda x: x["day"])))
                     .alias("last_p_date")))


def _shares(counts: DataFrame, within: Column, beyond: Column, none: Column,
            total: Column, by: tuple[str, ...] = ("source_description", "population_id")) -> DataFrame:
    """Bucket shares per group; a group without any counted row (its Rx claims all precede
    their member's professional claims) has nothing to share and is left out."""
    agg = (counts.groupBy(*by)
           .agg(F.sum(within).alias("w"), F.sum(beyond).alias("b"), F.sum(none).alias("n"),
                F.sum(total).alias("total_p_claims"))
           .where(F.col("total_p_claims") > 0))
    return agg.select(
        *by,
        rounded_ratio("w", "total_p_claims", 0, 2, as_double=True).alias("within_year_perc"),
        rounded_ratio("b", "total_p_claims", 0, 2, as_double=True).alias("not_within_year_perc"),
        rounded_ratio("n", "total_p_claims", 0, 2, as_double=True).alias("no_p_claim_perc"),
        F.col("total_p_claims").cast("long").alias("total_p_claims"))


def lookback_shares(rx: DataFrame, professional: DataFrame, within_days: int = 365) -> DataFrame:
    """Per source and population, the share of gap rows in each bucket, rounded to 2 dp.

    The unit is the (Rx claim, distinct gap) row, so one claim can count in both dated
    buckets and a claim with only later professional claims counts in none.
    """
    c = day_bucket_counts(rx, professional, within_days)
    n = F.col("rx_claims")
    return _shares(c, F.col("within") * n, F.col("beyond") * n, F.col("none") * n,
                   (F.col("within") + F.col("beyond") + F.col("none")) * n)


def lookback_shares_per_claim(rx: DataFrame, professional: DataFrame,
                              within_days: int = 365) -> DataFrame:
    """Each Rx claim counted once, by its nearest professional claim on or before it."""
    c = day_bucket_counts(rx, professional, within_days)
    gap = F.datediff(F.col("rx_incurred_from_date"), F.col("last_p_date"))
    last = F.col("last_p_date")
    n = F.col("rx_claims")
    zero = F.lit(0).cast("long")
    return _shares(c,
                   F.when(last.isNotNull() & (gap <= within_days), n).otherwise(zero),
                   F.when(last.isNotNull() & (gap > within_days), n).otherwise(zero),
                   F.when(last.isNull(), n).otherwise(zero),
                   n)


def lookback_shares_by_month(rx: DataFrame, professional: DataFrame,
                             within_days: int = 365) -> DataFrame:
    """The bucket shares of ``lookback_shares`` per source, population and Rx claim month,
    to follow the check over time (same unit: the (Rx claim, distinct gap) row)."""
    c = (day_bucket_counts(rx, professional, within_days)
         .withColumn("rx_month", F.trunc("rx_incurred_from_date", "month")))
    n = F.col("rx_claims")
    return _shares(c, F.col("within") * n, F.col("beyond") * n, F.col("none") * n,
                   (F.col("within") + F.col("beyond") + F.col("none")) * n,
                   by=("source_description", "population_id", "rx_month"))


def rx_professional_lookback(claims: DataFrame, p: LookbackParams) -> DataFrame:
    """The data-quality check: bucket shares per source and population."""
    return lookback_shares(rx_claims_in_window(claims, p), professional_claims_in_window(claims, p),
                           p.within_days)


def rx_lookback_per_claim(claims: DataFrame, p: LookbackParams) -> DataFrame:
    return lookback_shares_per_claim(rx_claims_in_window(claims, p),
                                     professional_claims_in_window(claims, p), p.within_days)


def rx_claims_lacking_recent_professional(claims: DataFrame, p: LookbackParams) -> DataFrame:
    """Rx claims with no professional claim 0 to ``within_days`` days before them.

    The test runs once per member key and Rx day; the claims of the days that fail it are
    joined back (NULL-safe, so claims of a NULL member key are listed too).
    """
    rx = rx_claims_in_window(claims, p)
    days = (day_bucket_counts(rx, professional_claims_in_window(claims, p), p.within_days)
            .where(F.col("within") == 0)
            .select(*[F.col(c).alias(f"d_{c}") for c in MEMBER_KEY],
                    F.col("rx_incurred_from_date").alias("d_day"), "last_p_date"))
    cond = [rx[c].eqNullSafe(days[f"d_{c}"]) for c in MEMBER_KEY] + \
        [rx["rx_incurred_from_date"] == days["d_day"]]
    return (rx.join(days, cond, "inner")
            .select("source_description", "population_id", "claim_uid", "empi_id",
                    "rx_incurred_from_date", "last_p_date"))


def rx_lookback_trend(claims: DataFrame, p: LookbackParams) -> DataFrame:
    """The look-back check per Rx claim month."""
    return lookback_shares_by_month(rx_claims_in_window(claims, p),
                                    professional_claims_in_window(claims, p), p.within_days)
