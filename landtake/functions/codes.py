"""String keys derived from asset numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compound_code(num: Column, prefix_len: int = 6) -> Column:
    """First ``prefix_len`` characters of a building number; shorter numbers pass whole.

    Counts characters, not bytes, and keeps case and blanks.
    """
    return F.substring(num, 1, prefix_len)


def is_clean_phone(phone: Column) -> Column:
    """True when the stored phone is exactly 11 ASCII digits."""
    return F.coalesce(phone.rlike(r"\A[0-9]{11}\z"), F.lit(False))
