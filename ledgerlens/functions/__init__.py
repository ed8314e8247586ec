"""Column-expression helpers: clock and calendar, rounding, business rules."""

from ledgerlens.functions.dates import (
    day_boundaries_crossed,
    days_before,
    elapsed_whole_days,
    full_month_name,
    midnight_of,
    minute_boundaries_crossed,
    months_before,
    resolve_as_of,
    resolve_date,
    shift_months,
    ts_literal,
    week_start_sunday,
    years_before,
)
from ledgerlens.functions.numeric import (
    finite_double,
    percent_half_even,
    percent_half_up,
    round_half_even,
)
from ledgerlens.functions.rules import (
    DEFAULT_SLA_HOURS,
    DEFAULT_TIER_BOUNDS,
    settlement_tier,
    sla_threshold,
)

__all__ = [
    "DEFAULT_SLA_HOURS",
    "DEFAULT_TIER_BOUNDS",
    "day_boundaries_crossed",
    "days_before",
    "elapsed_whole_days",
    "finite_double",
    "full_month_name",
    "midnight_of",
    "minute_boundaries_crossed",
    "months_before",
    "percent_half_even",
    "percent_half_up",
    "resolve_as_of",
    "resolve_date",
    "round_half_even",
    "settlement_tier",
    "shift_months",
    "sla_threshold",
    "ts_literal",
    "week_start_sunday",
    "years_before",
]
