"""Season features: day of year and its position on a yearly circle."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightscore.config import SEASON_PERIOD_DAYS


def day_of_year(date: str | Column) -> Column:
    """Day number within the year, 1 to 366."""
    return F.dayofyear(F.col(date) if isinstance(date, str) else date)


def cyclic_pair(value: str | Column, period: float = SEASON_PERIOD_DAYS) -> tuple[Column, Column]:
    """Sine and cosine of ``value * (2*pi / period)``.

    The angle step ``2*pi / period`` is formed first and then multiplied by the
    value, so results match a computation done in that order bit for bit. The
    period stays fixed, so with 365 day 366 of a leap year lands on day 1.
    """
    step = 2.0 * math.pi / period
    v = F.col(value) if isinstance(value, str) else value
    angle = v * F.lit(step)
    return F.sin(angle), F.cos(angle)
