"""Exact, linearly interpolated percentiles without gathering a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in the single
task that finishes the group. Here equal values are counted first, so that a
common value is one row, and the counted values are range-sorted on (group,
value), which spreads a large group over many partitions. Running counts within
a partition and a small table of the counts per (group, partition) give each
value the span of ranks it holds; the values whose spans contain the wanted
ranks are picked by a join on group and partition.

A percentile ``p`` of ``N`` sorted values is the value at 0-based position
``p * (N - 1)``, interpolated linearly between its two neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.operators.demand import literal_rows
from spokestat.session import materialize


def exact_percentiles(df: DataFrame, groups: list[str], value: str, levels: list[float], names: list[str]) -> DataFrame:
    """Percentiles of ``value`` (NULLs ignored) per group; one row per group
    with at least one value, or exactly one row when ``groups`` is empty.
    Groups of any size and number take the same path."""
    keys = list(groups) or ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    data = base.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    # Writing the sorted values once fixes which partition holds them.
    counted = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = materialize(counted.orderBy(*keys, "_v").withColumn("_pid", F.spark_partition_id()), "ranked_values")
    parts = placed.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_rows"))
    parts = parts.select(
        *keys, "_pid", "_rows",
        (F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_pid")) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_n"),
    )

    # For each level the ranks on both sides of its position, in the partition that holds them.
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p")) for i, p in enumerate(levels)])
    asked = parts.select("*", F.inline(wanted)).withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
    low = F.floor("_pos").cast("long")
    sides = F.array(F.struct(F.lit(0).alias("_side"), low.alias("_r")),
                    F.struct(F.lit(1).alias("_side"), F.least(low + 1, F.col("_n") - 1).alias("_r")))
    local = asked.select(*keys, "_pid", "_i", (F.col("_pos") - low).alias("_frac"), "_offset", "_rows", F.inline(sides))
    rank = F.col("_r") - F.col("_offset")
    local = local.where((rank >= 0) & (rank < F.col("_rows"))).select(*keys, "_pid", "_i", "_frac", "_side", rank.alias("_r"))

    upto = F.sum("_c").over(Window.partitionBy(*keys, "_pid").orderBy("_v"))
    spans = placed.select(*keys, "_pid", "_v", "_c", upto.alias("_upto"))
    picked = spans.join(local, [*keys, "_pid"]).where((F.col("_r") < F.col("_upto")) & (F.col("_r") >= F.col("_upto") - F.col("_c")))
    per_level = picked.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_v1"),
        F.max("_frac").alias("_frac"))
    value_at = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")
    result = per_level.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, value_at)).alias(name) for i, name in enumerate(names)])
    if groups:
        return result
    return literal_rows(df, "_all", [0]).join(result, "_all", "left").drop("_all")
