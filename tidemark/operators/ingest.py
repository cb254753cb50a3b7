"""Ingestion: raw line tables to typed events, with a reason for every reject.

A line table has ``seq`` (arrival order), ``arrived_at`` and ``line``. A
:class:`LineLayout` says how a line splits into fields and how each used
field is typed. :func:`parse_lines` produces every typed column plus
``reason``, the first rule the line breaks, so that one scan feeds both the
typed table and the quarantine.

The parse is staged (split, trim, convert, judge) so that every field is
trimmed and converted once per line; everything is a JVM column expression
inside one generated-code stage, and no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    field,
    split_fields,
    strict_int32,
    strict_int64,
    strip_quotes,
    trim_control,
)
from tidemark.functions.time import epoch_seconds_to_ts, parse_log_time

# Reject reasons, in the order they are tested.
REASON_NULL = "null"
REASON_FIELDS = "fields"
REASON_NUMBER = "number"
REASON_TIME = "time"

# Field kinds: how a trimmed field becomes a typed value, and whether a
# failed conversion rejects the line.
_CONVERT = {
    "int64": strict_int64,
    "int32": strict_int32,
    "text": lambda t: t,
    "unquoted": strip_quotes,
    "epoch_seconds": lambda t: epoch_seconds_to_ts(strict_int64(t)),
    "log_time": parse_log_time,
}
_REQUIRED_KINDS = {"int64", "int32", "epoch_seconds", "log_time"}


@dataclass(frozen=True)
class LineLayout:
    """How one kind of line is split and typed.

    ``fields`` lists ``(column, 1-based field index, kind)``; fields that are
    not listed are ignored, as are fields after the last listed one.
    """

    name: str
    sep: str
    min_fields: int
    fields: tuple[tuple[str, int, str], ...]
    conversion_reason: str

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name, _, _ in self.fields)


# Shop behaviour: user,item,category,behavior,epoch_seconds
BEHAVIOR = LineLayout(
    "behavior_lines", ",", 5,
    (
        ("user_id", 1, "int64"),
        ("item_id", 2, "int64"),
        ("category_id", 3, "int32"),
        ("behavior", 4, "text"),
        ("ts", 5, "epoch_seconds"),
    ),
    REASON_NUMBER,
)
# Web access log: ip user - dd/MM/yyyy:HH:mm:ss zone method url
ACCESS = LineLayout(
    "access_lines", " ", 7,
    (
        ("ip", 1, "text"),
        ("user_id", 2, "text"),
        ("ts", 4, "log_time"),
        ("method", 6, "text"),
        ("url", 7, "text"),
    ),
    REASON_TIME,
)
# Login attempts: user,ip,type,epoch_seconds (ip and type may be quoted)
LOGIN = LineLayout(
    "login_lines", ",", 4,
    (
        ("user_id", 1, "int64"),
        ("ip", 2, "unquoted"),
        ("event_type", 3, "unquoted"),
        ("ts", 4, "epoch_seconds"),
    ),
    REASON_NUMBER,
)
# Order life cycle: order,type,epoch_seconds (types kept as written)
ORDER = LineLayout(
    "order_lines", ",", 3,
    (
        ("order_id", 1, "int64"),
        ("event_type", 2, "text"),
        ("ts", 3, "epoch_seconds"),
    ),
    REASON_NUMBER,
)

LAYOUTS = {layout.name: layout for layout in (BEHAVIOR, ACCESS, LOGIN, ORDER)}


def parse_lines(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every line of ``lines`` by ``layout``.

    Output: ``seq``, ``line``, the layout's typed columns, ``reason`` (null for
    a valid line) and any extra input columns named in ``keep``.
    """
    split = lines.select(
        "seq", "line", *keep, split_fields(F.col("line"), layout.sep).alias("_fields")
    )
    trimmed = split.select(
        "seq", "line", *keep, F.size("_fields").alias("_n"),
        *[trim_control(field(F.col("_fields"), i)).alias(f"_t{i}") for _, i, _ in layout.fields],
    )
    typed = trimmed.select(
        "seq", "line", *keep, "_n",
        *[_CONVERT[kind](F.col(f"_t{i}")).alias(name) for name, i, kind in layout.fields],
    )
    bad_conversion = F.lit(False)
    for name, _, kind in layout.fields:
        if kind in _REQUIRED_KINDS:
            bad_conversion = bad_conversion | F.col(name).isNull()
    reason = (
        F.when(F.col("line").isNull(), F.lit(REASON_NULL))
        .when(F.col("_n") < layout.min_fields, F.lit(REASON_FIELDS))
        .when(bad_conversion, F.lit(layout.conversion_reason))
    )
    # The row leaves through a one-element generator. Filters on its columns
    # (valid lines, page views) then run on the computed values; without it
    # Catalyst would push them below the projections and copy the whole
    # parse into every predicate.
    out = ["seq", "line", *keep, *layout.columns]
    row = F.struct(*[F.col(c) for c in out], reason.alias("reason"))
    return typed.select(F.inline(F.array(row)))


def valid_events(parsed: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed rows of valid lines: ``seq``, the layout's columns and ``keep``."""
    return parsed.where(F.col("reason").isNull()).select("seq", *layout.columns, *keep)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``seq``, the line as stored and the reject reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def ingest(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the valid lines; malformed lines are dropped."""
    return valid_events(parse_lines(lines, layout, keep), layout, keep)


def ingest_or_fail(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Typed events, failing the job at the first malformed line.

    The check is a filter, so no projection or pruning can skip it: any
    action over the result raises an error naming an offending ``seq``.
    """
    parsed = parse_lines(lines, layout)
    message = F.concat(
        F.lit(f"malformed line in {layout.name} at seq "),
        F.col("seq").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    checked = parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    )
    return checked.select("seq", *layout.columns)


def error_summary(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """One row of line counts for a table: lines, valid, invalid, null lines."""
    parsed = parse_lines(lines, layout)
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
    ).select(
        F.lit(layout.name).alias("table_name"),
        "lines",
        "valid",
        (F.col("lines") - F.col("valid")).alias("invalid"),
        "null_lines",
    )
