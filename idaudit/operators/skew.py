"""Joins that keep hot keys out of the shuffle.

A placeholder ID, a platform user with thousands of documents or a zero
that a third of a column holds all hash to one shuffle partition.  When the
keyed side already counts the rows of each key (``weight``), the keys above
a threshold are joined by broadcast and removed from the big side before
the shuffle join.  The hot list holds at most ``total weight / threshold``
rows, so its broadcast has a proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is joined by broadcast instead of a shuffle.
HOT_KEY_ROWS = 1_000_000


def split_hot_join(big: DataFrame, keyed: DataFrame, keys: Sequence[str], weight_col: str,
                   how: str = "inner", threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``big`` to ``keyed`` (one row per key) on ``keys``, hot keys by broadcast.

    ``how`` is ``inner`` or ``left_semi``.  The result equals the plain join.
    """
    keys = list(keys)
    hot = keyed.filter(F.col(weight_col) > threshold)
    cold = keyed.filter(F.col(weight_col) <= threshold)
    hot_part = big.join(F.broadcast(hot), keys, how)
    cold_big = big.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return hot_part.unionByName(cold_big.join(cold, keys, how))
