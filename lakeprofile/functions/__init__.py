"""Column expressions shared by the profiling, quality and audit jobs."""

from lakeprofile.functions.expressions import (
    blank_text,
    digits_only,
    float_text,
    missing_cell,
    number_from_text,
    number_text,
    payload_bytes,
    percent_one_decimal,
    percent_text,
    quote,
    text_length,
)

__all__ = [
    "blank_text",
    "digits_only",
    "float_text",
    "missing_cell",
    "number_from_text",
    "number_text",
    "payload_bytes",
    "percent_one_decimal",
    "percent_text",
    "quote",
    "text_length",
]
