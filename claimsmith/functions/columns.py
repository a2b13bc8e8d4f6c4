"""Shared column expressions of the claims jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MEDICAL_FORMS = ("I", "P")
PHARMACY_FORM = "Rx"
PROFESSIONAL_FORM = "P"
DENIED = "D"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_id(d: str | Column) -> Column:
    """Date to its integer month id ``yyyyMM01``."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + 1).cast("int")


def month_of_id(month_date_id: str | Column) -> Column:
    """Integer ``yyyyMMdd`` month id to its date."""
    return F.to_date(col(month_date_id).cast("string"), "yyyyMMdd")


def not_denied(status: str | Column) -> Column:
    """Status filter that keeps unknown (NULL) status: ``status <> 'D' OR status IS NULL``."""
    s = col(status)
    return (s != DENIED) | s.isNull()


def is_medical_form(form_type: str | Column) -> Column:
    return col(form_type).isin(*MEDICAL_FORMS)


def is_pharmacy_form(form_type: str | Column) -> Column:
    return col(form_type) == PHARMACY_FORM


def contains_ignore_case(c: str | Column, text: str) -> Column:
    """``c ILIKE '%text%'``; NULL input gives NULL, which filters like false."""
    return F.lower(col(c)).contains(text.lower())


def in_list(c: str | Column, values) -> Column:
    """Case-sensitive ``IN (values)``."""
    values = list(values)
    if any(v is None for v in values):
        raise ValueError("a NULL in an IN list never matches; leave it out")
    return col(c).isin(*values)


def not_in_list(c: str | Column, values) -> Column:
    """``NOT IN (values)``. A NULL in the list would drop every row, so it is refused."""
    values = list(values)
    if any(v is None for v in values):
        raise ValueError("a NULL in a NOT IN list drops every row; leave it out")
    if not values:
        return col(c).isNotNull()
    return ~col(c).isin(*values)


def integral_divide(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of integral decimals with ``b > 0``.

    Decimal division keeps six fractional digits and rounds, so the floor of the quotient
    can be one too high; the remainder check corrects it.
    """
    q0 = F.floor(a / b).cast("decimal(38,0)")
    rem = a - q0 * b
    return (F.when(rem < 0, q0 - 1).when(rem >= b, q0 + 1).otherwise(q0)).cast("decimal(38,0)")


def rounded_ratio(num: str | Column, den: str | Column, num_scale: int, out_scale: int,
                  as_double: bool = False) -> Column:
    """``num / den`` rounded half away from zero to ``out_scale`` decimals, exactly.

    ``num`` is an integer or a decimal with at most ``num_scale`` decimals; ``den`` is a
    count. The quotient is computed in integers (units of the last kept decimal), so no
    intermediate rounding can move a value across a rounding boundary. NULL when ``num``
    is NULL or ``den`` is NULL or not positive. Returns DECIMAL(38, out_scale), or DOUBLE.
    """
    num, den = col(num), col(den)
    n = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    if out_scale >= num_scale:
        m = (n * F.lit(10 ** (out_scale - num_scale))).cast("decimal(38,0)")
        big_d = d
    else:
        m = n
        big_d = (d * F.lit(10 ** (num_scale - out_scale))).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    quotient = integral_divide((F.abs(m) * two + big_d).cast("decimal(38,0)"),
                               (big_d * two).cast("decimal(38,0)"))
    r = F.when(m < 0, -quotient).otherwise(quotient)
    if as_double:
        value = r.cast("double") / F.lit(float(10 ** out_scale))
    else:
        unit = F.lit(Decimal(1).scaleb(-out_scale)).cast(f"decimal({out_scale + 1},{out_scale})")
        value = (r * unit).cast(f"decimal(38,{out_scale})")
    return F.when(num.isNotNull() & den.isNotNull() & (den > 0), value)


def distinct_estimate(c: str | Column, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values: a mergeable HLL sketch (exact while the
    sketch still lists its hash coupons, i.e. for small groups), as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_config_k)).cast("double")
