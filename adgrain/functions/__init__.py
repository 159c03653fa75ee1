"""Column-level helpers built from ``pyspark.sql.functions`` only."""

from adgrain.functions.compare import differs
from adgrain.functions.numeric import percent, ratio
from adgrain.functions.text import WHITESPACE, split_list, trim_whitespace

__all__ = [
    "WHITESPACE",
    "differs",
    "percent",
    "ratio",
    "split_list",
    "trim_whitespace",
]
