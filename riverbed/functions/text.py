"""Text expressions: identity keys, blank detection and location parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(c: Column | str) -> Column:
    """Customer identity: the email lower-cased with edge white space removed."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space (spaces, tabs, line breaks)."""
    return _col(c).rlike(r"^\s*$")


def state_code(location: Column | str) -> Column:
    """State of a ``City, ST`` location: the text after the last ``', '``, up to its first ``'-'``.

    ``'A-B, NY-NJ'`` gives ``'NY'``; a null location or one without ``', '`` gives null.
    """
    loc = _col(location)
    tail = F.substring_index(loc, ", ", -1)
    return F.when(F.instr(loc, ", ") > 0, F.substring_index(tail, "-", 1))


def loose_text(c: Column | str) -> Column:
    """Text for comparison without regard to letter case and surplus white space; blank text becomes null."""
    x = F.trim(F.regexp_replace(F.lower(_col(c)), r"[ \t\r\n]+", " "))
    return F.when(x != "", x)
