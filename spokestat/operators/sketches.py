"""Approximate statistics for very large fleets and ride volumes.

Quantiles use mergeable KLL sketches: each map task keeps a bounded sketch per
group and only sketches are shuffled, so one scan serves groups of every size.
Distinct counts use the DataSketches HLL sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Size parameter of the quantile sketches (rank error about 0.03%), and the ranks at which they are read.
SKETCH_SIZE, RANKS = 8000, 4000


def quantiles(df: DataFrame, groups: list[str], specs: list[tuple[str, list[float], list[str]]],
              count_name: str | None = None) -> DataFrame:
    """Quantiles per group, with a rank error well below 0.5%.

    ``specs`` lists ``(value column, levels, output names)``. A sketch is read at
    evenly spaced ranks; the two stored values next to a level's place among the
    group's rows are interpolated, which is exact while a group is small.
    NULLs don't count; a group without values has NULL quantiles. With no
    ``groups`` the whole input is one group.
    """
    ranks = F.split(F.lit(",".join(str((i + 0.5) / RANKS) for i in range(RANKS))), ",").cast("array<double>")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (value, _, _) in enumerate(specs):
        v = F.col(value).cast("double")
        aggs += [F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias(f"_s{i}"), F.count(v).alias(f"_n{i}")]
    read = df.groupBy(*groups).agg(*aggs)
    for i in range(len(specs)):
        values = F.when(F.col(f"_n{i}") > 0, F.kll_sketch_get_quantile_double(f"_s{i}", ranks))
        read = read.withColumn(f"_v{i}", values)

    def at(i: int, row: Column) -> Column:
        """The value of a row, counted from 0 in ascending order."""
        place = F.floor((row + 0.5) / F.col(f"_n{i}") * RANKS).cast("int")
        return F.get(f"_v{i}", F.least(place, F.lit(RANKS - 1)))

    cols = [F.col(g) for g in groups]
    if count_name:
        cols.append(F.col("_rows").alias(count_name))
    for i, (_, levels, names) in enumerate(specs):
        for level, name in zip(levels, names):
            place = F.lit(float(level)) * (F.col(f"_n{i}") - 1)
            low, high = at(i, F.floor(place)), at(i, F.ceil(place))
            cols.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return read.select(*cols)


def approx_distinct_per_group(df: DataFrame, group: str, value: str, count_name: str, distinct_name: str,
                              lg_k: int = 14) -> DataFrame:
    """Rows and an estimate of distinct ``value`` per group.

    Uses the Apache DataSketches HLL sketch (``hll_sketch_agg``) with 2^lg_k
    buckets: relative standard error about 1.04 / 2^(lg_k/2), 0.8% at the
    default, so a 5% bound is six standard errors away. A sketch starts as a
    short list of hashed values and only grows to its full size for groups
    with many distinct values, so the partial sketches shuffled per group and
    task stay small for the typical station.
    """
    return df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name),
                                 F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(distinct_name))
