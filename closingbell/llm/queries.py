"""Queries that run the corpus operators on full tables with default settings. Each takes a session and a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    sha2,
    size,
)

from closingbell.llm.chats import drop_prefix_conversations, render_conversations
from closingbell.llm.decontamination import find_contamination
from closingbell.llm.languages import fit_languages, identify_languages
from closingbell.llm.licenses import EvidenceKind, Rule, read_rules, scan_licenses
from closingbell.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from closingbell.llm.near_duplicates import cluster_near_duplicates
from closingbell.llm.perplexity import score_documents
from closingbell.llm.phrases import mine_collocations
from closingbell.llm.quality import fit_quality, score_quality
from closingbell.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    read_table,
)
from closingbell.llm.token_counts import length_histogram
from closingbell.llm.token_store import (
    read_documents,
    read_stored_keys,
    write_token_store,
)
from closingbell.llm.tokenizing import Vocabulary
from closingbell.runtime import scratch_path

# Assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
# The most common license names, mapped to their labels. Every match is reported, regardless of context.
BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the documents from training."""
    docs = read_table(spark, folder, DOCUMENTS)
    is_held_out = _is_in_fold(1, of=3)
    scored = score_quality(
        docs, fit_quality(docs, read_table(spark, folder, LABELS).filter(~is_held_out))
    )
    return scored.select(
        "doc_id",
        is_held_out,
        "score",
        "predicted",
        size("line_scores").alias("n_lines"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model, holding out a tenth of the documents from training."""
    is_held_out = _is_in_fold(0, of=10)
    scored = score_documents(
        read_table(spark, folder, DOCUMENTS), learn_from=~is_held_out
    )
    return scored.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact histogram of tokenized lengths, with totals, quantiles and retention at each context limit."""
    return length_histogram(read_table(spark, folder, DOCUMENTS), Vocabulary(spark))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read each back through the index and compute its checksum."""
    return export_token_store(
        read_table(spark, folder, DOCUMENTS), scratch_path(spark, "tokens")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language and language spans, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, DOCUMENTS)
    is_held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the representative to keep."""
    clusters = cluster_near_duplicates(read_table(spark, folder, DOCUMENTS))
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix the same size as the corpus."""
    sizes = compute_document_sizes(read_table(spark, folder, DOCUMENTS))
    copy_counts = count_copies(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render the logged conversations as ChatML, dropping any that are a prefix of a longer one."""
    return render_conversations(
        drop_prefix_conversations(read_table(spark, folder, CONVERSATIONS))
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 top-scoring phrases of two to five words that occur at least 100 times."""
    return mine_collocations(read_table(spark, folder, DOCUMENTS))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's license labels and the positions of its first and last `BASE_LICENSES` matches."""
    rules = [
        *(Rule.of_phrase(*entry) for entry in BASE_LICENSES.items()),
        *read_rules(),
    ]
    base_matches = F.filter(
        "detections",
        lambda detection: detection["kind"] == EvidenceKind.PHRASE.name.lower(),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, DOCUMENTS), rules).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
        format_labels(col("labels")).alias("resolved_labels"),
    )


def export_token_store(docs: DataFrame, path: str) -> DataFrame:
    """Write `docs` to a new token store and return each document's offset and checksum, read back from the store."""
    store = write_token_store(
        docs, path, Vocabulary(docs.sparkSession), END_OF_DOCUMENT
    )
    stored_docs = read_documents(read_stored_keys(docs.sparkSession, store), store)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
