"""Time stamps added to climate readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts.cast("timestamp"))


def day_of_year0(ts: Column) -> Column:
    """Day of year counted from 0 for 1 January."""
    return F.dayofyear(ts) - 1


def month_start(ts: Column) -> Column:
    """First instant of the month holding ``ts``."""
    return F.date_trunc("month", ts)
