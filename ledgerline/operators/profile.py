"""Column statistics that guide layout choices.

All statistics are computed in one pass per table with map-side partial
aggregation; only one row per column reaches the driver or the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_stats(one_row: DataFrame, columns: list[str], stats: list[str]) -> DataFrame:
    """Turn ``<stat>__<column>`` fields of a one-row frame into one row per column."""
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{s}__{c}").alias(s) for s in stats]) for c in columns]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact row, NULL and distinct counts for every column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        aggs.append((F.count(F.lit(1)) - F.count(F.col(c))).alias(f"null_count__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"distinct_count__{c}"))
    one = df.agg(*aggs)
    for c in df.columns:
        one = one.withColumn(f"row_count__{c}", F.col("rows"))
    return _unpivot_stats(one, df.columns, ["row_count", "null_count", "distinct_count"])


def sketch_input(df: DataFrame, column: str) -> Column:
    """The column in a form an HLL sketch accepts, one value per distinct value:
    integers as BIGINT, anything else as text after a fixed letter, since a
    sketch skips empty strings."""
    dtype = dict(df.dtypes)[column]
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return F.col(column).cast("bigint")
    return F.concat(F.lit("s"), F.col(column).cast("string"))


def column_sketches(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: the row count and a mergeable HLL sketch per column.

    Sketches of separate loads combine with ``hll_union_agg``, so a table's
    distinct counts can be kept current without rescanning old data.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        aggs.append(F.hll_sketch_agg(sketch_input(df, c), lg_k).alias(f"sketch__{c}"))
    return df.agg(*aggs)


def approx_cardinality(df: DataFrame, table_name: str, lg_k: int = 14) -> DataFrame:
    """Exact row count and an HLL distinct estimate for every column.

    With ``lg_k`` = 14 a sketch holds 2^14 four-bit buckets (8 KB) and the
    relative standard error is about 0.8%, so a 5% error is a six-sigma event.
    The sketches are built by a partial aggregate on every task and merged
    once; no value is shuffled.
    """
    sketches = column_sketches(df, lg_k)
    one = sketches.select(
        "rows", *[F.hll_sketch_estimate(f"sketch__{c}").alias(f"approx_distinct__{c}") for c in df.columns])
    for c in df.columns:
        one = one.withColumn(f"row_count__{c}", F.col("rows"))
    out = _unpivot_stats(one, df.columns, ["row_count", "approx_distinct"])
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "row_count",
                      "approx_distinct")


def prefix_selectivity(df: DataFrame, column: str, max_length: int = 10) -> DataFrame:
    """Distinct lower-cased prefixes of ``column`` for each length 1..max_length.

    Prefixes are deduplicated per length with a partial aggregate before
    counting, so a common prefix never gathers its rows in one task.
    """
    values = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
    prefixes = (values.select(F.explode(F.sequence(F.lit(1), F.lit(max_length))).alias("prefix_length"),
                              "_v")
                .select("prefix_length",
                        F.lower(F.expr("substring(_v, 1, prefix_length)")).alias("_p"))
                .distinct()
                .groupBy("prefix_length").agg(F.count(F.lit(1)).alias("distinct_prefixes")))
    whole = values.agg(F.count_distinct(F.lower("_v"))).scalar()
    lengths = df.sparkSession.range(1, max_length + 1).select(F.col("id").cast("int").alias("prefix_length"))
    return lengths.join(prefixes, "prefix_length", "left").select(
        "prefix_length", F.coalesce("distinct_prefixes", F.lit(0)).alias("distinct_prefixes"),
        whole.alias("distinct_values"))


def key_order_touch(df: DataFrame, first: tuple[str, Column], second: tuple[str, Column]) -> DataFrame:
    """Rows a lookup touches under a composite layout led by each column.

    A layout led by a column reads the rows matching that column's predicate;
    both layouts return the rows matching both predicates.
    """
    (name_a, pred_a), (name_b, pred_b) = first, second
    hit_a = F.coalesce(pred_a, F.lit(False))
    hit_b = F.coalesce(pred_b, F.lit(False))
    one = df.agg(F.count_if(hit_a).alias("a"), F.count_if(hit_b).alias("b"),
                 F.count_if(hit_a & hit_b).alias("ab"))
    rows = F.array(F.struct(F.lit(name_a).alias("leading_column"), F.col("a").alias("rows_touched"),
                            F.col("ab").alias("rows_returned")),
                   F.struct(F.lit(name_b).alias("leading_column"), F.col("b").alias("rows_touched"),
                            F.col("ab").alias("rows_returned")))
    return one.select(F.explode(rows).alias("r")).select("r.*")


# Quantile sketches hold hundredths as whole numbers, so that every value stays exact.
_HUNDREDTHS = 100
# Values a quantile sketch keeps per level: ranks are off by about 0.4% at most.
RANK_PRECISION = 800


def value_summaries(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(``table_name``, ``column_name``, ``value_count``, ``sketch``): how the values of
    numeric ``columns`` with up to two decimals are distributed, in one small row each."""
    aggs = []
    for name in columns:
        hundredths = (F.col(name) * _HUNDREDTHS).cast("bigint")
        aggs += [F.count(name).alias(f"value_count__{name}"),
                 F.kll_sketch_agg_bigint(hundredths, RANK_PRECISION).alias(f"sketch__{name}")]
    return _unpivot_stats(df.agg(*aggs), columns, ["value_count", "sketch"]).withColumn(
        "table_name", F.lit(table_name)).select("table_name", "column_name", "value_count", "sketch")


def quantiles(summaries: DataFrame, percents: list[int]) -> DataFrame:
    """The value at each of ``percents`` of every summarised column, NULL if it has none."""
    values = F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_bigint(
        "sketch", F.array(*[F.lit(p / 100) for p in percents])))
    value = (F.get("values", F.col("place")).cast("decimal(14,0)") / _HUNDREDTHS).cast("decimal(12,2)")
    return (summaries.withColumn("values", values)
            .select("*", F.posexplode(F.array(*[F.lit(p) for p in percents])).alias("place", "percent"))
            .select("table_name", "column_name", "percent", "value_count", value.alias("value")))


def estimate_range(summaries: DataFrame, table_name: str, column: str, low: float, high: float) -> int:
    """About how many rows have ``column`` from ``low`` to ``high``, by the summary alone."""
    def share_up_to(hundredths: int) -> Column:
        return F.kll_sketch_get_rank_bigint("sketch", F.lit(hundredths).cast("bigint"))

    within = share_up_to(round(high * _HUNDREDTHS)) - share_up_to(round(low * _HUNDREDTHS) - 1)
    found = (summaries.filter((F.col("table_name") == table_name) & (F.col("column_name") == column))
             .filter("value_count > 0").select(F.round(within * F.col("value_count")).cast("bigint")).first())
    return found[0] if found else 0


# Members a group's sketch keeps, as a power of two; smaller groups are counted exactly.
GROUP_PRECISION = 14


def group_summaries(members: DataFrame, group: str, member: str) -> DataFrame:
    """(``group``, ``sketch``): one small summary of the distinct members of each group.

    A row without a member keeps its group in the result, empty if it has no other.
    """
    return members.groupBy(F.col(group).alias("group")).agg(
        F.theta_sketch_agg(F.col(member), GROUP_PRECISION).alias("sketch"))


def group_overlaps(summaries: DataFrame) -> DataFrame:
    """(``group_a``, ``group_b``, ``members_both``) for every pair of different groups, from
    their summaries alone.  The estimate is off by about 0.4% of the pair's members."""
    a = summaries.select(F.col("group").alias("group_a"), F.col("sketch").alias("_a"))
    b = summaries.select(F.col("group").alias("group_b"), F.col("sketch").alias("_b"))
    return a.join(b, F.col("group_a") < F.col("group_b")).select(
        "group_a", "group_b", F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("members_both"))
