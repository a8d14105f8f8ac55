"""Dense row numbers in key order without funnelling rows through one task.

A global ``row_number()`` window moves every row to a single partition.
Here the key range is cut into buckets at approximate quantiles (a list of
``buckets - 1`` boundaries, bounded by the parameter), rows are numbered
within their bucket by a window partitioned on the bucket, and each
bucket's offset (the total size of the lower buckets, one row per bucket)
is added back through a broadcast join.

The bucket is a pure function of the key and the fixed boundary list, so
the bucket sizes and the in-bucket positions always agree, also when a
stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ERROR = 0.001


def number_in_order(df: DataFrame, order_col: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in ascending numeric ``order_col`` (unique, non-NULL)."""
    spark = df.sparkSession
    n = max(1, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)], QUANTILE_ERROR))) if n > 1 else []
    key = F.col(order_col)
    if bounds:
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < key))
    else:
        bucket = F.lit(0)
    keyed = df.withColumn("_bucket", bucket)
    offsets = (
        keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    positioned = keyed.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1)
    return (
        positioned.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )
