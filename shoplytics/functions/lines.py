"""Splitting landed delimited lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line, sep: str = ",") -> Column:
    """All fields of an unquoted line, empty ones kept (including trailing ones)."""
    return F.split(_col(line), sep, -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, null when the line is shorter."""
    return F.get(fields, position - 1)


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)
