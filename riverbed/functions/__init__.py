"""Column expressions shared by the jobs. Every function returns a ``Column`` and stays JVM-side."""

from riverbed.functions.numbers import round_half_up, strict_cast, blank_to_null
from riverbed.functions.text import email_key, state_code, is_blank
from riverbed.functions.time import (
    epoch_ms_to_ts,
    epoch_ms_to_whole_second_ts,
    epoch_ms_to_utc_date,
    epoch_ms_floor_minute,
    calendar_parts,
    weekday_sunday_zero,
)
from riverbed.functions.keys import songplay_key, pseudonym

__all__ = [
    "round_half_up",
    "strict_cast",
    "blank_to_null",
    "email_key",
    "state_code",
    "is_blank",
    "epoch_ms_to_ts",
    "epoch_ms_to_whole_second_ts",
    "epoch_ms_to_utc_date",
    "epoch_ms_floor_minute",
    "calendar_parts",
    "weekday_sunday_zero",
    "songplay_key",
    "pseudonym",
]
