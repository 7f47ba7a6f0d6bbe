"""Operators on DataFrames: schema repair, aggregates, layout, profiling, quality and dedupe."""

from ledgerlake.operators.aggregates import (
    TOTAL_LABELS,
    last_activity,
    latest_by_code,
    latest_by_code_time,
    split_by_code,
    sum_by_code,
)
from ledgerlake.operators.layout import (
    cluster_for_write,
    compact_sorted,
    narrow_to,
    rows_per_partition,
    spread_evenly,
)
from ledgerlake.operators.mapping import apply_mapping, drop_null_fields, resolve_choice
from ledgerlake.operators.profile import profile_schema, rows_per_value

__all__ = [
    "TOTAL_LABELS",
    "cluster_for_write",
    "compact_sorted",
    "drop_null_fields",
    "last_activity",
    "latest_by_code",
    "latest_by_code_time",
    "narrow_to",
    "profile_schema",
    "rows_per_partition",
    "rows_per_value",
    "split_by_code",
    "spread_evenly",
    "sum_by_code",
]
