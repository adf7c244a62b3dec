"""Top-k selection for groups that may be far too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, spark_partition_id

_MERGE_FAN_IN = 32


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's top `k` rows with a 1-based `rank`, using a tree merge of the per-partition results."""
    rank = row_number().over(Window.partitionBy(group_col, "part").orderBy(*order_by))
    ranked = df.withColumn("part", spark_partition_id())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        ranked = ranked.withColumn(
            "part", pmod("part", lit(num_partitions))
        ).withColumn("rank", rank)
        ranked = ranked.filter(col("rank") <= k)
        if num_partitions == 1:
            return ranked.drop("part")
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
