"""Track companies across name and stock code changes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pandas_udf

from closingbell.functions.text import strip_space
from closingbell.operators.components import connected_components
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint


def build_stock_lineage(raw_listings: DataFrame) -> DataFrame:
    """Group stock codes linked transitively by a shared name, and label each group with its smallest code.

    Names are NFC-normalized and stripped of outer whitespace before comparison; null and empty names never match.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    raw_names = (
        raw_listings.dropna(subset="stock_code")
        .select("stock_code", "stock_name")
        .distinct()
    )
    normalized_names = checkpoint(
        raw_names.select(
            "stock_code", strip_space(normalize_nfc("stock_name")).alias("name")
        )
    )
    valid_names = normalized_names.where(col("name") != "")

    # Linking each code to the smallest code with the same name connects them all without generating every pair.
    name_groups = valid_names.groupBy("name").agg(
        F.min("stock_code").alias("a"), count(lit(1)).alias("bearers")
    )
    edges = lookup_join(
        valid_names.withColumnRenamed("stock_code", "b"),
        name_groups.where(col("bearers") > 1),
        ["name"],
    )
    components = checkpoint(
        connected_components(edges).withColumnRenamed("node", "stock_code")
    )
    lineages = components.groupBy("component").agg(
        F.min("stock_code").alias("first"), count(lit(1)).alias("size")
    )
    linked_codes = lookup_join(components, lineages, ["component"])
    return (
        normalized_names.select("stock_code")
        .distinct()
        .join(linked_codes, "stock_code", "left")
        .select(
            "stock_code",
            coalesce("first", "stock_code").alias("lineage_code"),
            coalesce("size", lit(1)).alias("lineage_size"),
        )
    )
