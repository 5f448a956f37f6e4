"""Join helpers.

Spark picks the join algorithm; there are no broadcast hints.  Adaptive
execution turns a sort-merge join into a broadcast join only after measuring
the real size in bytes, and splits skewed partitions of inner joins.  One-row
lookups are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_many(one: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """``one LEFT JOIN many USING (key)`` that stays balanced when a key is hot.

    ``one`` has a row per key (a dimension such as customers); ``many`` is a
    fact table where one key may hold a large share of the rows.  Adaptive
    execution can split a skewed partition of an inner join on either side,
    but for a left outer join only on the left.  So the result is built as
    the inner join (splittable) plus the ``one`` rows whose key appears in no
    ``many`` row, found by an anti join against the distinct keys (a partial
    aggregate collapses a hot key to one row before the shuffle).
    """
    matched = one.join(many, key, "inner")
    keys = many.select(key).distinct()
    unmatched = one.join(keys, key, "left_anti")
    missing = [F.lit(None).cast(dtype).alias(name) for name, dtype in many.dtypes if name != key]
    return matched.unionByName(unmatched.select(*one.columns, *missing))
