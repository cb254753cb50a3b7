"""Column expressions shared by the operators: text cleanup, strict number and
time parsing, and time-zone independent rendering."""

from tidemark.functions.text import (
    field,
    split_fields,
    strict_int32,
    strict_int64,
    strip_quotes,
    trim_control,
)
from tidemark.functions.time import (
    epoch_seconds_to_ts,
    floor_to_step,
    micros_to_ts,
    parse_log_time,
    ts_micros,
    utc_text,
)

__all__ = [
    "field",
    "split_fields",
    "strict_int32",
    "strict_int64",
    "strip_quotes",
    "trim_control",
    "epoch_seconds_to_ts",
    "floor_to_step",
    "micros_to_ts",
    "parse_log_time",
    "ts_micros",
    "utc_text",
]
