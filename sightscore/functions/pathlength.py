"""Average path length of unsuccessful search in a binary search tree.

``c(n)`` normalises isolation-tree path lengths (Liu, Ting and Zhou, 2008):
c(n) = 2 H(n-1) - 2 (n-1) / n for n > 1 and 0 otherwise, where H is the
harmonic number. H(k) is summed exactly for k <= 10 and approximated by
ln k + Euler's constant above that; both branches must stay as they are for
scores to agree with forests scored elsewhere.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euler-Mascheroni constant, to the ten decimals used by the approximation.
EULER_GAMMA = 0.5772156649
# Largest k whose harmonic number is summed exactly.
EXACT_HARMONIC_LIMIT = 10


# H(1) to H(10).
EXACT_HARMONICS = tuple(accumulate(1.0 / k for k in range(1, EXACT_HARMONIC_LIMIT + 1)))


def _harmonic_expr(k: Column) -> Column:
    table = F.array(*[F.lit(h) for h in EXACT_HARMONICS])
    return (
        F.when(k <= 0, F.lit(0.0))
        .when(k <= EXACT_HARMONIC_LIMIT, F.element_at(table, k.cast("int")))
        .otherwise(F.log(k.cast("double")) + F.lit(EULER_GAMMA))
    )


def average_path_length_expr(size: str | Column) -> Column:
    """c(size) as a Spark column (0 for sizes <= 1)."""
    n = F.col(size) if isinstance(size, str) else size
    n = n.cast("long")
    return F.when(n <= 1, F.lit(0.0)).otherwise(
        F.lit(2.0) * _harmonic_expr(n - 1) - (F.lit(2.0) * (n - 1).cast("double") / n.cast("double"))
    )


def average_path_length(size: int) -> float:
    """c(size) as a number."""
    if size <= 1:
        return 0.0
    k = size - 1
    harmonic = EXACT_HARMONICS[k - 1] if k <= EXACT_HARMONIC_LIMIT else math.log(k) + EULER_GAMMA
    return 2.0 * harmonic - 2.0 * k / size


def score_from_mean_path(mean_path: str | Column, sample_size: int) -> Column:
    """Anomaly score 2^(-mean path / c(psi)); 0 when c(psi) is not positive.

    Short average paths mean a row is easy to isolate, so higher is more anomalous.
    """
    if sample_size <= 1:
        return F.lit(0.0)
    m = F.col(mean_path) if isinstance(mean_path, str) else mean_path
    return F.pow(F.lit(2.0), -(m / average_path_length_expr(F.lit(sample_size))))
