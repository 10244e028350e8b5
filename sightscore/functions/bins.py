"""Quantile-bin labels from a list of boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_bin_label(value: str | Column, boundaries: Sequence[float], prefix: str = "Q") -> Column:
    """Label ``Q1``..``Qk`` for k = len(boundaries) - 1 right-closed intervals.

    Q1 = [b0, b1] and Qi = (b(i-1), bi]. A value inside no interval (below b0,
    above the last boundary, or null) takes the last label. Repeated boundaries
    are kept, so they leave empty bins rather than shifting later labels; rows
    with equal values always share a label.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = [float(x) for x in boundaries]
    k = len(b) - 1
    if k < 1:
        raise ValueError("need at least two boundaries")
    expr = F.when((v >= F.lit(b[0])) & (v <= F.lit(b[1])), F.lit(f"{prefix}1"))
    for i in range(2, k + 1):
        expr = expr.when((v > F.lit(b[i - 1])) & (v <= F.lit(b[i])), F.lit(f"{prefix}{i}"))
    return expr.otherwise(F.lit(f"{prefix}{k}"))
