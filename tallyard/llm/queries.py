"""Queries that run each operator on a full table in a data directory, with production settings.

Texts, spans and token lists are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import (
    bpe,
    decontamination,
    exact_dedup,
    main_text,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
    toxicity,
)
from tallyard.llm.tables import SCHEMAS, read_table, table_path
from tallyard.llm.training import HeldOutFold
from tallyard.llm.vocabulary import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
QUALITY_FOLD = HeldOutFold(folds=5, remainder=0)
QUALITY_THRESHOLD = 0.3
TOXICITY_FOLD = HeldOutFold(folds=3, remainder=1)
TOXICITY_THRESHOLD = 0.7
REPEAT_BYTES = 400
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(
        docs, _training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _with_prediction(
        quality.score_quality(docs, model), QUALITY_FOLD, QUALITY_THRESHOLD
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with weights fitted on the pages that declare an article."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize what is removed and kept per document."""
    docs = read_table(spark, data_dir, "documents")
    return repeats.remove_repeated_strings(docs, REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to BPE tokens and decode them back to text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), round_trip=True
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs_path = table_path(data_dir, "documents")
    decisions = (
        exact_dedup.Deduplicator(spark, docs_path, SCHEMAS["documents"])
        .catch_up()
        .decisions()
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per document and benchmark item it contains. Clean documents are omitted."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, benchmark_items(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = _training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic spans. A third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    formatted = scored.withColumn(
        "sentences", _format_spans("sentences", "start", "end")
    )
    return _with_prediction(formatted, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the four base kinds."""
    base_kinds = [detector.kind for detector in pii.DETECTORS if detector.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: HeldOutFold
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~fold.holds()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_prediction(
    scored: DataFrame, fold: HeldOutFold, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        fold.holds().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("bigint")
