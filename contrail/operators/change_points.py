"""Days on which a rule's violation rate really shifted.

Rows are counted per day for all rules in one scan. A series then has one row a
day, so each is cut by a single task however many flights there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import pct
from contrail.operators.quality import Rule

ANY_RULE = "ALL"
# Twice the log-likelihood that a cut must gain.
LEAST_GAIN = 20.0


def _times_log(count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """``count * ln(share)``, 0 where the count is 0."""
    return np.where(count > 0, count * np.log(np.where(count > 0, share, 1.0)), 0.0)


def likelihood(rows: np.ndarray, violations: np.ndarray) -> np.ndarray:
    """Log-likelihood of so many violations under their own rate."""
    return (_times_log(violations, violations / np.maximum(rows, 1))
            + _times_log(rows - violations, (rows - violations) / np.maximum(rows, 1)))


def stretches(rows: np.ndarray, violations: np.ndarray, least_gain: float = LEAST_GAIN) -> list[tuple[int, int]]:
    """Ranges of days between which the rate shifts: cut where it gains most, then each part anew."""
    total, broken = np.r_[0, np.cumsum(rows)], np.r_[0, np.cumsum(violations)]
    done, open_ = [], [(0, len(rows))]
    while open_:
        start, end = open_.pop()
        cuts = np.arange(start + 1, end)
        if len(cuts):
            left = likelihood(total[cuts] - total[start], broken[cuts] - broken[start])
            right = likelihood(total[end] - total[cuts], broken[end] - broken[cuts])
            gain = 2 * (left + right - likelihood(total[end] - total[start], broken[end] - broken[start]))
            best = int(np.argmax(gain))
            if gain[best] >= least_gain:
                open_ += [(int(cuts[best]), end), (start, int(cuts[best]))]
                continue
        done.append((start, end))
    return sorted(done)


def _cut_series(days):
    import pandas as pd

    days = days.sort_values("flightdate")
    rows, violations = days["scored_rows"].to_numpy(), days["violations"].to_numpy()
    found = [(days["code"].iloc[0], days["flightdate"].iloc[a], days["flightdate"].iloc[b - 1], rows[a:b].sum(), violations[a:b].sum())
             for a, b in stretches(rows, violations)]
    return pd.DataFrame(found, columns=["code", "from_date", "to_date", "scored_rows", "violations"])


def rejection_change_points(scored: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule, and for ``ALL`` together, the stretches of days with a steady violation rate."""
    counts = [F.count_if(F.expr(rule.condition)).alias(rule.code) for rule in rules]
    counts.append(F.count_if(F.col("rejection_reason").isNotNull()).alias(ANY_RULE))
    codes = [rule.code for rule in rules] + [ANY_RULE]
    daily = scored.where("flightdate is not null").groupBy("flightdate").agg(F.count(F.lit(1)).alias("scored_rows"), *counts)
    series = daily.unpivot(["flightdate", "scored_rows"], codes, "code", "violations")
    return (series.groupBy("code").applyInPandas(_cut_series, "code string, from_date date, to_date date, scored_rows long, violations long")
            .withColumn("violation_pct", pct("violations", "scored_rows")))
