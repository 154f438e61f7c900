"""Column-level building blocks: lenient parsing, exact rates and flags."""

from dugout.functions.parsing import (
    date_from_text,
    lenient_decimal,
    lenient_int,
    strip_all_whitespace,
)
from dugout.functions.metrics import (
    base_state,
    bases_loaded,
    is_called_strike,
    is_hit_label,
    is_home_run_label,
    is_in_play,
    is_swinging_strike,
    late_and_close,
    mean_places,
    on_base,
    pa_result,
    rate,
    rate_sum,
    risp,
    total_bases,
    two_outs,
)

__all__ = [
    "base_state",
    "bases_loaded",
    "date_from_text",
    "is_called_strike",
    "is_hit_label",
    "is_home_run_label",
    "is_in_play",
    "is_swinging_strike",
    "late_and_close",
    "lenient_decimal",
    "lenient_int",
    "mean_places",
    "on_base",
    "pa_result",
    "rate",
    "rate_sum",
    "risp",
    "strip_all_whitespace",
    "total_bases",
    "two_outs",
]
