"""DataFrame operators, grouped by concern. Each takes DataFrames and returns a lazy DataFrame."""

from ledgerlens.operators import (
    anomaly,
    approx,
    current_state,
    dashboard,
    extract,
    history,
    payments,
    quality,
    reconcile,
    settlement,
    sla,
    workload,
)

__all__ = ["anomaly", "approx", "current_state", "dashboard", "extract", "history", "payments", "quality",
           "reconcile", "settlement", "sla", "workload"]
