"""Text cleaning of fare-device fields and the tap key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def digits_int(c) -> Column:
    """Integer value of a text made only of digits, else NULL (also on overflow)."""
    t = _col(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def route_int(c) -> Column:
    """Declared route: trimmed, one trailing non-digit dropped (``51E`` is 51), then its integer value."""
    return digits_int(F.regexp_replace(F.trim(_col(c)), "[^0-9]$", ""))


def last4_int(c) -> Column:
    """Device number: the last four characters of the trimmed text as an integer."""
    return digits_int(F.substring(F.trim(_col(c)), -4, 4))


def tap_key(card, day, sec) -> Column:
    """Tap key ``card_yyyy-MM-dd_second``; a NULL part counts as the empty string."""
    return F.concat_ws(
        "_",
        F.coalesce(_col(card), F.lit("")),
        F.coalesce(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("")),
        F.coalesce(_col(sec).cast("string"), F.lit("")),
    )
