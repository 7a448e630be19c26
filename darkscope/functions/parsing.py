"""Parsing of the free-text price and posting-time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkscope.functions.text import col_of

# First run of ASCII digits, optionally followed by a dot and more digits.
FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"
# Accepted posting-time forms: a date, or a date and time with a space or T, optional
# fractional seconds and an optional trailing Z.
POST_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?$"


def first_number(price) -> Column:
    """The first number in a price text as a double, with no currency conversion.

    ``$1,299.00`` gives 1.0, ``0.005 BTC`` 0.005, ``-5`` 5.0, ``.5`` 5.0; no number gives null.
    """
    m = F.regexp_extract(col_of(price), FIRST_NUMBER, 1)
    return F.when(m != "", m.try_cast("double"))


def digits_and_dots_number(price) -> Column:
    """Every digit and dot of the price kept in order, read as a number when it is one.

    ``$1,299.00`` gives 1299.0; ``10.5 USD (0.002 BTC)`` keeps ``10.50.002`` and gives null.
    """
    kept = F.regexp_replace(col_of(price), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike("[0-9]"), kept.try_cast("double"))


def strip_space(c) -> Column:
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def post_time(raw) -> Column:
    """Parse a posting time as a wall-clock ``TIMESTAMP_NTZ``; any other text gives null.

    Impossible dates and times (``2021-02-30``, ``0000-00-00``) are null as well.
    """
    t = strip_space(raw)
    norm = F.regexp_replace(F.regexp_replace(t, "T", " "), "Z$", "")
    return F.when(t.rlike(POST_TIME_FORM), norm.try_cast("timestamp_ntz"))
