"""Column expressions used by the flow jobs. All are built-in Spark SQL functions."""

from flowforest.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    HEX_PATTERN,
    quote,
    sql_string,
    read_number,
    read_number_sql,
    round_half_up,
    round_half_up_sql,
    port_number,
    double_text,
    array_text,
)
from flowforest.functions.text import attack_category, strip_line

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "HEX_PATTERN",
    "quote",
    "sql_string",
    "read_number",
    "read_number_sql",
    "round_half_up",
    "round_half_up_sql",
    "port_number",
    "double_text",
    "array_text",
    "attack_category",
    "strip_line",
]
