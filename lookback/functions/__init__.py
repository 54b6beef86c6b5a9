"""Column expressions shared by the operators; all run inside the JVM."""

from lookback.functions.columns import (
    aging_weight,
    epoch_millis,
    fold_event_type,
    format_log_time,
    hash_uniform,
    md5_uniform,
    parse_log_time,
    utc_wall_clock,
)

__all__ = [
    "aging_weight",
    "epoch_millis",
    "fold_event_type",
    "format_log_time",
    "hash_uniform",
    "md5_uniform",
    "parse_log_time",
    "utc_wall_clock",
]
