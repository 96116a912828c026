"""Reading numbers out of text and typed columns, rounding, ports and number-to-text.

The per-column expressions are written as Spark SQL text: a wide table needs dozens of
them, and one parsed expression per column keeps plan construction cheap on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, FloatType, DoubleType

# A decimal or E-notation number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN, Infinity and hexadecimal are not numbers here.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and decimal digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"
# A hexadecimal integer with a 0x prefix.
HEX_PATTERN = "^0[xX][0-9a-fA-F]+$"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_number_sql(name: str, dtype: DataType) -> str:
    """SQL text of :func:`read_number` for column ``name`` of type ``dtype``."""
    q = quote(name)
    if isinstance(dtype, StringType):
        return f"CASE WHEN trim({q}) RLIKE '{DECIMAL_PATTERN}' THEN CAST(trim({q}) AS DOUBLE) END"
    if isinstance(dtype, (FloatType, DoubleType)):
        return f"CASE WHEN NOT isnan({q}) THEN CAST({q} AS DOUBLE) END"
    if isinstance(dtype, NumericType):
        return f"CAST({q} AS DOUBLE)"
    raise TypeError(f"cannot read {dtype.simpleString()} as a number")


def read_number(name: str, dtype: DataType) -> Column:
    """Read a feature value as a double; anything that is not a number becomes null.

    Text is trimmed and must be a decimal or E-notation number; blanks, '-', 'NaN' and other
    text are null. Typed numbers keep their value, except NaN, which is null. The result is
    idempotent: reading a double column that was already read changes nothing.
    """
    return F.expr(read_number_sql(name, dtype))


def round_half_up_sql(expr: str, decimals: int) -> str:
    """SQL text of :func:`round_half_up` over the SQL expression ``expr``."""
    return f"round({expr}, {int(decimals)})"


def round_half_up(name: str, decimals: int) -> Column:
    """Round a double half away from zero on its shortest decimal text (0.5005 -> 0.501).

    Spark's ``round`` on a double goes through the value's shortest decimal representation,
    which is the rule the jobs need; rounding twice equals rounding once.
    """
    return F.expr(round_half_up_sql(quote(name), decimals))


def port_number(name: str) -> Column:
    """Turn port text into an int: decimal digits or 0x hexadecimal, 0 to 65535, else null."""
    t = f"trim({quote(name)})"
    digits = f"TRIM(LEADING '0' FROM {t})"
    hex_digits = f"TRIM(LEADING '0' FROM substring({t}, 3))"
    decimal_value = f"CASE WHEN length({digits}) <= 5 THEN CAST(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS INT) END"
    hex_value = (
        f"CASE WHEN length({hex_digits}) <= 4 THEN "
        f"CAST(conv(CASE WHEN {hex_digits} = '' THEN '0' ELSE {hex_digits} END, 16, 10) AS INT) END"
    )
    value = f"(CASE WHEN {t} RLIKE '^[0-9]+$' THEN {decimal_value} WHEN {t} RLIKE '{HEX_PATTERN}' THEN {hex_value} END)"
    return F.expr(f"CASE WHEN {value} <= 65535 THEN {value} END")


def double_text(column: str | Column) -> Column:
    """A double as text: plain form for magnitudes in [0.001, 1e7), else scientific (5.0E-4)."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast("double").cast("string")


def array_text(column: str | Column) -> Column:
    """Join a double array's entries with ',' and no spaces; a null array stays null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNotNull(), F.concat_ws(",", F.transform(c, lambda x: double_text(x))))
