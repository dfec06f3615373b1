"""Exact and approximate discrete quantiles.

The quantile at p of a multiset is the smallest value v in it such that at least a fraction p of
the values are <= v (the discrete, "nearest rank" quantile).

Spark's built-in exact percentile aggregates keep every value of a group in one task's memory,
which does not survive a large table. `exact_quantiles` instead works on distinct values:

1. count each distinct value (map-side combined, so hot values cost nothing extra);
2. cut the distinct values into balanced ranges with an approximate quantile sketch;
3. inside each range, a running sum gives every distinct value its cumulative count within
   the range; the ranges' totals (at most 64 rows per group) are prefix-summed and
   broadcast back as offsets;
4. offset plus running sum is each distinct value's exact cumulative count;
5. the answer is the smallest value whose cumulative count reaches p * n, compared exactly in
   decimal arithmetic.

Each window runs over one range of distinct values, so no task ever holds a whole column.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import col_of, valid_number

MIN_RANGES = 16
MAX_RANGES = 64
SKETCH_ACCURACY = 10000


def _p_literal(p: float) -> Column:
    return F.lit(Decimal(repr(float(p))))


def count_below(x: Column, bounds: Column, n: int) -> Column:
    """Number of the n ascending values of the array `bounds` that are < x, as a binary search
    written out as nested CASE WHEN: about log2(n) comparisons per row, all inside generated
    code (a higher-order array function would be interpreted row by row)."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.element_at(bounds, mid + 1) < x, node(mid + 1, hi)).otherwise(node(lo, mid))

    return node(0, n)


def default_ranges(spark) -> int:
    """Ranges per group: the shuffle parallelism, kept between 16 and 64. More ranges keep
    more tasks busy; past 64 the range lookup grows too large for generated code, and 64
    ranges already leave each window a small share of the distinct values."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(MAX_RANGES, max(MIN_RANGES, parts))


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    probs: dict[str, float],
    by: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """One row per group of `by` (one row overall when `by` is empty, NULLs on empty input)
    with `n`, the number of valid values, and one column per entry of `probs` holding that
    discrete quantile. NULL and NaN values are ignored.

    few_groups says that `by` has a handful of values (such as metric names), so the per-group
    range bounds and offsets may be broadcast; without it they are joined normally."""
    by = list(by)
    spark = df.sparkSession
    ranges = ranges or default_ranges(spark)
    small = few_groups or not by
    x = col_of(value)
    vals = df.select(*by, x.alias("_x")).where(valid_number("_x"))
    counted = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))

    cut_probs = [i / ranges for i in range(1, ranges)]
    bounds = counted.groupBy(*by).agg(
        F.percentile_approx("_x", cut_probs, SKETCH_ACCURACY).alias("_bounds"),
        F.sum("_c").alias("n"),
    )
    if by:
        ranged = counted.join(F.broadcast(bounds) if small else bounds, by)
    else:
        ranged = counted.crossJoin(F.broadcast(bounds))
    ranged = ranged.withColumn(
        "_range", count_below(F.col("_x"), F.col("_bounds"), len(cut_probs))
    ).drop("_bounds")

    running = Window.partitionBy(*by, "_range").orderBy("_x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = ranged.withColumn("_in", F.sum("_c").over(running))

    range_totals = ranged.groupBy(*by, "_range").agg(F.sum("_c").alias("_rc"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *by, "_range", F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_off")
    )
    cum = within.join(F.broadcast(offsets) if small else offsets, by + ["_range"]).withColumn(
        "_cum", F.col("_off") + F.col("_in")
    )
    picks = [
        F.min(F.when(F.col("_cum") >= _p_literal(p) * F.col("n"), F.col("_x"))).alias(name)
        for name, p in probs.items()
    ]
    result = cum.groupBy(*by).agg(F.first("n").alias("n"), *picks)
    if by:
        return result
    one = spark.range(1).select(F.lit(1).alias("_one"))
    return one.join(result.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def approx_quantiles(
    df: DataFrame,
    value: Column | str,
    probs: dict[str, float],
    by: list[str] | tuple[str, ...] = (),
    accuracy: int = 100000,
) -> DataFrame:
    """Like `exact_quantiles`, but from a mergeable sketch whose rank error is at most
    n / accuracy. Each answer is a value of the column."""
    by = list(by)
    vals = df.select(*by, col_of(value).alias("_x")).where(valid_number("_x"))
    names = list(probs)
    agg = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", [probs[k] for k in names], accuracy).alias("_q"),
    )
    out = agg.select(*by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
    if by:
        return out
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(out.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
