"""Reproducible uniform draws made from hashes.

A draw is a pure function of what it is for (a purpose tag, the seed and the
ids involved), never of row position or partitioning, so a job gives the same
sample and the same trees however its input is split, and a retried task
reproduces its draws exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53
SCALE = float(2**_BITS)


def _parts(parts) -> list[Column]:
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def uniform_bits(*parts) -> Column:
    """53 uniformly distributed bits (a long in [0, 2^53)) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*_parts(parts)), 64 - _BITS)


def uniform_draw(*parts) -> Column:
    """Uniform double in [0, 1) hashed from ``parts``."""
    return uniform_bits(*parts).cast("double") / F.lit(SCALE)
