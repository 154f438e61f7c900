"""Rates, counting columns and situation flags shared by the reports.

Every rate is exact: the numerator is widened to a decimal, divided by the
count, and rounded half away from zero once.  A zero or NULL denominator
gives NULL.  Results are returned as doubles, the form reports publish.
Doing the arithmetic on decimals (not doubles) matters: with binary floating
point, ratios such as 201/400 round the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.schemas import (
    CALLED_STRIKE_LABELS,
    HIT_RESULTS,
    IN_PLAY_LABELS,
    PA_RESULT_MAP,
    SWINGING_STRIKE_LABELS,
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_ratio(n: Column | str, d: Column | str) -> Column:
    n, d = _as_col(n), _as_col(d)
    den = F.when(d != 0, d.cast("decimal(20,0)"))
    return n.cast("decimal(20,0)") / den


def rate(n: Column | str, d: Column | str, places: int = 3) -> Column:
    """``n / d`` exact, rounded half away from zero, as double; NULL when ``d`` is 0."""
    return F.round(_exact_ratio(n, d), places).cast("double")


def rate_sum(n1, d1, n2, d2, places: int = 3) -> Column:
    """``n1/d1 + n2/d2`` from the unrounded parts, rounded once (OPS-style).

    NULL when either denominator is 0.
    """
    return F.round(_exact_ratio(n1, d1) + _exact_ratio(n2, d2), places).cast("double")


def mean_places(total: Column | str, count: Column | str, places: int = 1) -> Column:
    """Mean of decimal values from their exact sum and non-NULL count.

    Rounded half away from zero (-1.25 -> -1.3); NULL when the count is 0.
    """
    total, count = _as_col(total), _as_col(count)
    return F.round(total / F.when(count != 0, count.cast("decimal(20,0)")), places).cast(
        "double"
    )


# ---------------------------------------------------------------------------
# Plate-appearance results
# ---------------------------------------------------------------------------


def pa_result(hit_type: Column | str) -> Column:
    """Map a raw event label to its result; unknown labels and NULL give ``other``."""
    ht = _as_col(hit_type)
    expr = None
    for raw, mapped in PA_RESULT_MAP.items():
        expr = (F.when if expr is None else expr.when)(ht == raw, F.lit(mapped))
    return expr.otherwise(F.lit("other"))


def total_bases(result: Column | str) -> Column:
    """1, 2, 3 or 4 for a single, double, triple or home run, else 0."""
    r = _as_col(result)
    return (
        F.when(r == "single", 1)
        .when(r == "double", 2)
        .when(r == "triple", 3)
        .when(r == "home_run", 4)
        .otherwise(0)
    )


def on_base(result: Column | str) -> Column:
    """1 when the result reaches base (hit, walk or hit by pitch), else 0."""
    r = _as_col(result)
    return F.when(r.isin(*HIT_RESULTS, "walk", "hbp"), 1).otherwise(0)


# ---------------------------------------------------------------------------
# Situations
# ---------------------------------------------------------------------------


def risp(df_r2: Column | str = "runner_on_2b", df_r3: Column | str = "runner_on_3b") -> Column:
    """Runner on second or third; unknown counts as false."""
    return F.coalesce(_as_col(df_r2) | _as_col(df_r3), F.lit(False))


def late_and_close(inning="inning", home="home_score", away="away_score", min_inning=7, margin=2):
    """Inning at least 7 with the score within 2 runs; NULLs never qualify."""
    cond = (_as_col(inning) >= min_inning) & (F.abs(_as_col(home) - _as_col(away)) <= margin)
    return F.coalesce(cond, F.lit(False))


def bases_loaded(r1="runner_on_1b", r2="runner_on_2b", r3="runner_on_3b") -> Column:
    """All three bases occupied."""
    return F.coalesce(_as_col(r1) & _as_col(r2) & _as_col(r3), F.lit(False))


def two_outs(outs="outs_before") -> Column:
    """Two outs before the plate appearance."""
    return F.coalesce(_as_col(outs) == 2, F.lit(False))


def base_state(r1="runner_on_1b", r2="runner_on_2b", r3="runner_on_3b") -> Column:
    """One of ``___ 1__ _2_ __3 12_ 1_3 _23 123``; any unknown flag gives ``___``."""
    a, b, c = _as_col(r1), _as_col(r2), _as_col(r3)
    known = a.isNotNull() & b.isNotNull() & c.isNotNull()
    code = F.concat(
        F.when(a, "1").otherwise("_"),
        F.when(b, "2").otherwise("_"),
        F.when(c, "3").otherwise("_"),
    )
    return F.when(known, code).otherwise(F.lit("___"))


# ---------------------------------------------------------------------------
# Pitch outcomes
# ---------------------------------------------------------------------------


def is_swinging_strike(pitch_result="pitch_result") -> Column:
    return F.coalesce(_as_col(pitch_result).isin(*SWINGING_STRIKE_LABELS), F.lit(False))


def is_called_strike(pitch_result="pitch_result") -> Column:
    return F.coalesce(_as_col(pitch_result).isin(*CALLED_STRIKE_LABELS), F.lit(False))


def is_in_play(pitch_result="pitch_result") -> Column:
    return F.coalesce(_as_col(pitch_result).isin(*IN_PLAY_LABELS), F.lit(False))


def is_hit_label(hit_type="hit_type") -> Column:
    return F.coalesce(_as_col(hit_type).isin(*HIT_RESULTS), F.lit(False))


def is_home_run_label(hit_type="hit_type") -> Column:
    return F.coalesce(_as_col(hit_type) == "home_run", F.lit(False))
