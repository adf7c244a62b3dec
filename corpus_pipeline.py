"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including extra
columns of any name. Every stage processes text without truncation and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from closingbell.llm.decontamination import drop_contaminated
from closingbell.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from closingbell.llm.near_duplicates import drop_near_duplicates
from closingbell.llm.quality import fit_quality, filter_by_quality
from closingbell.llm.queries import SOURCE_WEIGHTS, export_token_store
from closingbell.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table, stored
from closingbell.runtime import scratch_path
from closingbell.session import build_session

# Spark config key for the token store path. If unset, the store is written under the shared directory.
TOKEN_STORE = "spark.closingbell.llm.tokenStore"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Rows with null or blank text are dropped; nulls in other columns are ignored. A score of exactly 0.5 passes,
    so without labels all other rows are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, fit_quality(docs, read_table(spark, sf_dir, LABELS)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other, as do pairs exactly at the similarity threshold.
    Identical rows are kept once. Rows with a null id are dropped; nulls in other columns are ignored.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null or empty text are kept, and null or empty benchmark items never match. Nulls in other columns
    are ignored. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights at the same total size, with up to 3 copies per row.

    Null and empty texts have size 0 and are sampled normally. Within a source, rows with the same id (including
    null) are sampled together. A document is included if the source misses its target equally with or without it.
    """
    sizes = compute_document_sizes(docs)
    return apply_mix(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into a new token store and return a manifest of its contents.

    Null or empty text is encoded as just the end-of-document token. Rows with duplicate ids are all written, each
    with a copy number. Rows with a null id are dropped, and other columns are ignored.
    """
    return export_token_store(
        docs, spark.conf.get(TOKEN_STORE, None) or scratch_path(spark, "tokens")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared directory.

    Columns outside the `documents` schema would pass through the stages unchanged, regardless of name. Empty
    input produces an empty token store.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    manifest_df = run(build_session({TOKEN_STORE: args.store}), args.folder)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
