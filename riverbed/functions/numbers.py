"""Numeric conversions with explicit failure instead of silent nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

WHOLE = "decimal(18,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero (218.5 -> 219, -90.5 -> -91), as decimal(18,0)."""
    return F.round(_col(c), 0).cast(WHOLE)


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes null; any other text is kept."""
    x = _col(c)
    return F.when(x != F.lit(""), x)


def strict_cast(c: Column | str, to: str | DataType, what: str = "value") -> Column:
    """Cast, failing the job on text that does not convert, whatever the ANSI setting.

    A null input stays null; a non-null input whose cast gives null raises an error naming ``what``.
    """
    x = _col(c)
    t = to if isinstance(to, str) else to.simpleString()
    return _checked(x, x.try_cast(t), f"cannot convert {what} to {t}: ")


def text_to_whole(c: Column | str, what: str = "value") -> Column:
    """Parse number text (plain, decimal or exponent form) and round it half up to decimal(18,0)."""
    return round_half_up(strict_cast(c, "decimal(38,18)", what))


def _checked(x: Column, converted: Column, message: str) -> Column:
    return F.when(x.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(message), x.cast("string")))).otherwise(converted)


def _whole_number(x: Column, to: str) -> Column:
    as_double = x.try_cast("double")
    return F.coalesce(x.try_cast(to), F.when(as_double == F.floor(as_double), as_double.try_cast(to)))


def text_to_long(c: Column | str, what: str = "value") -> Column:
    """Parse integer text to bigint; whole-valued float text (1.7E12) is accepted, other text fails."""
    x = _col(c)
    return _checked(x, _whole_number(x, "long"), f"cannot convert {what} to bigint: ")


def text_to_int(c: Column | str, what: str = "value") -> Column:
    """Parse integer text to int; whole-valued float text (200.0) is accepted, other text and overflow fail."""
    x = _col(c)
    return _checked(x, _whole_number(x, "int"), f"cannot convert {what} to int: ")
