"""Text normalisation used by reports and ingest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
BYTE_ORDER_MARK = "﻿"


def attack_category(column: str | Column) -> Column:
    """Attack family text trimmed and lower-cased; 'unknown' when null or empty.

    Only case and surrounding white space are merged: 'backdoors' stays apart from 'backdoor'.
    """
    c = F.col(column) if isinstance(column, str) else column
    t = F.lower(F.btrim(c, F.lit(WHITE_SPACE)))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def strip_line(column: str | Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark from a raw line."""
    c = F.col(column) if isinstance(column, str) else column
    no_cr = F.regexp_replace(c, "\r\\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")
