"""Acceptance predicates: PASS / FAIL / N/A verdicts as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, FAIL, NA = "PASS", "FAIL", "N/A"

# Criterion names as they appear in criteria sheets and LIMS limit tables.
RSD_MAX = "%RSD max"
RECOVERY_MAX = "Mean % Recovery max"
RECOVERY_MIN = "Mean % Recovery min"
UEXP_MAX = "%Uexp (k=2) max"

# (criterion, summary metric, limit column, verdict column, True for a lower bound)
CHECKS = [
    (RSD_MAX, "rsd_pct", "rsd_max", "rsd_check", False),
    (RECOVERY_MAX, "recovery_pct", "recovery_max", "recovery_max_check", False),
    (RECOVERY_MIN, "recovery_pct", "recovery_min", "recovery_min_check", True),
    (UEXP_MAX, "uexp_pct", "uexp_max", "uexp_check", False),
]
KNOWN_CRITERIA = [c[0] for c in CHECKS]
VERDICT_COLUMNS = [c[3] for c in CHECKS]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def verdict(metric: Column | str, limit: Column | str, lower_bound: bool = False) -> Column:
    """Matrix rule: N/A without a limit, FAIL for a missing metric, else an
    inclusive comparison of the unrounded values with no tolerance."""
    m, lim = _col(metric), _col(limit)
    ok = (m >= lim) if lower_bound else (m <= lim)
    return F.when(lim.isNull(), NA).when(m.isNull(), FAIL).when(ok, PASS).otherwise(FAIL)


def verdict_with_presence(
    metric: Column | str, limit: Column | str, present: Column | str, lower_bound: bool = False
) -> Column:
    """Global-limit rule: N/A when the criterion is absent; a present criterion
    with a blank or non-numeric limit fails every row."""
    m, lim, p = _col(metric), _col(limit), _col(present)
    ok = (m >= lim) if lower_bound else (m <= lim)
    return (
        F.when(~F.coalesce(p, F.lit(False)), NA)
        .when(lim.isNull() | m.isNull(), FAIL)
        .when(ok, PASS)
        .otherwise(FAIL)
    )


def overall_status(*checks: Column | str) -> Column:
    """FAIL if any check failed, else PASS -- so all-N/A rows are PASS."""
    cols = [_col(c) for c in (checks or VERDICT_COLUMNS)]
    any_fail = F.greatest(*[(c == FAIL).cast("int") for c in cols]) if len(cols) > 1 else (cols[0] == FAIL).cast("int")
    return F.when(any_fail == 1, FAIL).otherwise(PASS)


def count_verdicts(value: str, *checks: Column | str) -> Column:
    cols = [_col(c) for c in (checks or VERDICT_COLUMNS)]
    total = None
    for c in cols:
        term = F.when(c == value, 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")
