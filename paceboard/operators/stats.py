"""Distributed statistics that never gather a whole group into one task.

Spark's exact ``median``/``percentile`` aggregates keep every distinct value
of a group in one task's memory at the final merge. One agent may hold a
large share of all loans or events, so an exact median here is found from
counts instead (see ``exact_median``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        key_cols = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys]
    else:
        key_cols = [left[k] for k in keys]
    return joined.select(
        *key_cols,
        *[left[c] for c in left.columns if c not in keys],
        *[renamed[c] for c in right.columns if c not in keys],
    )


def _locate(counts: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``_before`` (rows in earlier cells of the group) to per-cell counts ``_c``."""
    running = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_before", F.sum("_c").over(running) - F.col("_c"))


def _match(rows: DataFrame, targets: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose ``on`` columns equal a target's (null keys match null keys)."""
    renamed = targets.select(*[F.col(c).alias(f"_t_{c}") if c in on else F.col(c) for c in targets.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in on])
    return rows.join(renamed, cond, "inner").drop(*[f"_t_{c}" for c in on])


def exact_median(df: DataFrame, keys: list[str], value: str, bucket_width: float,
                 alias: str = "median", copies: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``: the middle value, or the
    mean of the two middle values. Null values are ignored; groups with no
    non-null value are absent. A row counts as often as its ``copies`` column says,
    once without one.

    Two aggregation passes find each middle position: counts per bucket of
    ``bucket_width`` locate the bucket holding it, then counts per exact value
    inside that bucket locate the value. Both passes only sum counts
    (combined map-side before the shuffle); only the located bucket's rows
    travel to the second pass, and only its distinct values are ordered. A
    group's bucket counts are bounded by its value range over the width, so
    choose a width small next to the spread of the values.
    """
    width = float(bucket_width)
    rows = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"), (F.col(copies) if copies else F.lit(1)).cast("bigint").alias("_w"))
    rows = rows.withColumn("_b", F.floor(F.col("_v") / F.lit(width)))

    # Pass 1: buckets. Each group asks for two positions, lo and hi (equal when n is odd).
    buckets = _locate(rows.groupBy(*keys, "_b").agg(F.sum("_w").alias("_c")), keys, "_b")
    buckets = buckets.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    positions = buckets.select(
        *keys, "_b", "_c", "_before",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("kind"), F.floor((F.col("_n") + 1) / 2).cast("bigint").alias("pos")),
            F.struct(F.lit("hi").alias("kind"), (F.floor(F.col("_n") / 2) + 1).cast("bigint").alias("pos")),
        )).alias("_p"))
    located = positions.where(
        (F.col("_p.pos") > F.col("_before")) & (F.col("_p.pos") <= F.col("_before") + F.col("_c"))
    ).select(*keys, "_b", F.col("_p.kind").alias("_kind"), (F.col("_p.pos") - F.col("_before")).alias("_rank"))

    # Pass 2: exact values inside the located bucket.
    in_bucket = _match(rows, located, keys + ["_b"])
    values = _locate(in_bucket.groupBy(*keys, "_kind", "_rank", "_v").agg(F.sum("_w").alias("_c")),
                     keys + ["_kind"], "_v")
    picked = values.where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(F.col("_kind") == "lo", F.col("_v"))) + F.max(F.when(F.col("_kind") == "hi", F.col("_v"))))
         / 2).alias(alias))
