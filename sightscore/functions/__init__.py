"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from sightscore.functions.draws import uniform_draw, uniform_bits
from sightscore.functions.parsing import (
    strict_date,
    to_count,
    to_double,
    to_flag,
    trimmed,
)
from sightscore.functions.pathlength import (
    EULER_GAMMA,
    average_path_length_expr,
    score_from_mean_path,
)
from sightscore.functions.season import cyclic_pair, day_of_year
from sightscore.functions.bins import quantile_bin_label

__all__ = [
    "EULER_GAMMA",
    "average_path_length_expr",
    "cyclic_pair",
    "day_of_year",
    "quantile_bin_label",
    "score_from_mean_path",
    "strict_date",
    "to_count",
    "to_double",
    "to_flag",
    "trimmed",
    "uniform_bits",
    "uniform_draw",
]
