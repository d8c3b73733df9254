"""Surrogate keys and pseudonyms built from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def songplay_key(session_id: Column | str, start_time: Column | str) -> Column:
    """32-character hex md5 of the session number followed directly by the start time text.

    The start time prints as ``yyyy-MM-dd HH:mm:ss``. ``concat`` (not ``concat_ws``) keeps the rule that a
    null part gives a null key, which the load then rejects.
    """
    text = F.concat(_col(session_id).cast("string"), F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"))
    return F.md5(text)


def pseudonym(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(_col(c).cast("string"), 256)
