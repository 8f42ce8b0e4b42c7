"""Report queries that run each operator over a corpus directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reelscore.llm.columns import assign_fold, to_utf8, word_count
from reelscore.llm.corpus import read_benchmark, read_documents, read_labels
from reelscore.llm.decontamination import find_contamination
from reelscore.llm.language import fit_language_model, identify_language
from reelscore.llm.mixing import MixConfig, cyclic_weights, plan_mix
from reelscore.llm.quality import QualityModel, fit_quality_model, score_quality
from reelscore.llm.secret_samples import generate_labelled_strings
from reelscore.llm.secret_scan import (
    PATTERNS,
    RANDOM_KIND,
    fit_randomness_model,
    scan_secrets,
)
from reelscore.llm.sharding import assign_shards, shard_for_key, uniform_layout
from reelscore.llm.simhash import near_duplicate_groups
from reelscore.llm.substrings import remove_repeated_spans

SHARDS = 24
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 8
MIX_CONFIG = MixConfig(
    cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2, shards=SHARDS
)


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on 80% of the corpus labels, holding out the rest for evaluation."""
    return fit_quality_model(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~_is_quality_holdout()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout set."""
    scored = score_quality(
        read_documents(spark, data_dir), corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus, and flag the holdout set."""
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold("doc_id", 4) == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to with ``num_shards + 1`` shards."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (length(to_utf8("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        records, uniform_layout(num_shards), tiebreak=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard", shard_for_key("doc_id", uniform_layout(num_shards + 1))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and checksums for the pattern-based matches."""
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(docs, fit_randomness_model(generate_labelled_strings(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                spans, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
            ),
            ",",
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        sha2(format_spans(pattern_matches, "value_start"), 256).alias("values_sha256"),
    )


def repeated_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and checksum the remaining text."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matches and their minimum edit distance."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )

    def format_match(match: Column) -> Column:
        return format_string(
            "item %s at words %d-%d", match["item_id"], match["start"], match["end"]
        )

    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        array_min("matches.distance").alias("min_distance"),
        array_join(transform("matches", format_match), "; ").alias("matches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, along with its source's size and target."""
    sized = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return plan_mix(sized, MIX_CONFIG, col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0
