"""Column expressions shared by the readers and reports."""

from tally.functions.columns import (
    WEEKDAY_LABELS,
    field,
    is_decimal,
    is_int32,
    is_int64,
    pack_columns,
    parse_mdy_date,
    round_tenth,
    split_fields,
    to_measure,
    to_trip_date,
    weekday_label,
)

__all__ = [
    "WEEKDAY_LABELS",
    "field",
    "is_decimal",
    "is_int32",
    "is_int64",
    "pack_columns",
    "parse_mdy_date",
    "round_tenth",
    "split_fields",
    "to_measure",
    "to_trip_date",
    "weekday_label",
]
