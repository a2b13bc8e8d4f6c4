"""The look-back shares, computed per member and day without forming claim pairs, equal a
brute-force count over every (pharmacy claim, professional claim) pair, on small generated
rows with NULL keys, same-day claims and professional claims after the pharmacy claim."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from claimsmith.plans.lookback import lookback_shares, lookback_shares_per_claim

BASE = dt.date(2020, 6, 1)


def _rows(rng: random.Random) -> list[tuple]:
    """Up to 12 generated claims: member, source and day."""
    return [(rng.choice(["m1", "m2", None]), rng.choice(["s1", "s2", None]),
             BASE + dt.timedelta(days=rng.randint(-500, 200))) for _ in range(rng.randint(0, 12))]


RX_SCHEMA = ("source_description string, population_id string, claim_uid string, "
             "form_type string, empi_id string, rx_incurred_from_date date")
P_SCHEMA = RX_SCHEMA.replace("rx_incurred_from_date", "p_incurred_from_date")


def _frames(spark, rx_rows, p_rows):
    rx = [(s, "pop", f"r{i}", "Rx", m, d) for i, (m, s, d) in enumerate(rx_rows)]
    p = [(s, "pop", f"p{i}", "P", m, d) for i, (m, s, d) in enumerate(p_rows)]
    return spark.createDataFrame(rx, RX_SCHEMA), spark.createDataFrame(p, P_SCHEMA)


def _share(part: int, total: int) -> float:
    return float((Decimal(part) / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _same(a, b) -> bool:
    return a is not None and a == b


def _brute_force(rx_rows, p_rows, per_claim: bool):
    counts = defaultdict(lambda: [0, 0, 0])
    for m, s, d in rx_rows:
        mine = [q for (qm, qs, q) in p_rows if _same(qm, m) and _same(qs, s)]
        c = counts[s]
        if per_claim:
            prior = [q for q in mine if q <= d]
            if not prior:
                c[2] += 1
            else:
                c[0 if (d - max(prior)).days <= 365 else 1] += 1
        elif not mine:
            c[2] += 1
        else:
            gaps = {(d - q).days for q in mine if q <= d}
            c[0] += sum(1 for g in gaps if g <= 365)
            c[1] += sum(1 for g in gaps if g > 365)
    out = set()
    for s, (w, b, n) in counts.items():
        t = w + b + n
        if t:
            out.add((s, "pop", _share(w, t), _share(b, t), _share(n, t), t))
    return out


@pytest.mark.parametrize("seed", range(12))
def test_shares_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rx_rows, p_rows = _rows(rng), _rows(rng)
    rx, p = _frames(spark, rx_rows, p_rows)
    got = {tuple(r) for r in lookback_shares(rx, p).collect()}
    assert got == _brute_force(rx_rows, p_rows, per_claim=False)


@pytest.mark.parametrize("seed", range(12))
def test_per_claim_shares_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rx_rows, p_rows = _rows(rng), _rows(rng)
    rx, p = _frames(spark, rx_rows, p_rows)
    got = {tuple(r) for r in lookback_shares_per_claim(rx, p).collect()}
    assert got == _brute_force(rx_rows, p_rows, per_claim=True)
