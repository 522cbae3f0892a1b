"""Pipeline that turns raw documents into training tokens using the ``tallyard.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark. All stages except the last only filter rows and preserve every column,
including extra ones. Every stage treats null text as empty, processes long texts without
truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import bpe, decontamination, exact_dedup, queries, simhash, toxicity
from tallyard.llm.shuffles import store, materialize_to_table
from tallyard.llm.tables import read_table
from tallyard.llm.vocabulary import tokenizer_path
from tallyard.sinks.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``.

    Empty texts are kept. Only the text is scored, so null ids and duplicate rows have no effect.
    """
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Empty texts are duplicates of each other. Null ids rank lowest, and identical rows are
    reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Blank texts form one cluster. Null ids sort last, and identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Empty texts are kept. Only the text is checked, so null ids and duplicate rows have no effect.
    """
    return decontamination.drop_leaked(docs, queries.benchmark_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and decoded ``text``.

    Empty texts have no tokens. Null ids and duplicate rows are kept; other columns are dropped.
    """
    encoded_df = bpe.encode(
        docs, tokenizer_path(queries.BYTE_TOKENIZER), round_trip=True
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, F.col("decoded").alias("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``output_dir`` is set, each result is persisted there as a table named after its stage.
    Tables are committed atomically, and a rerun resumes after the last completed stage, so use a
    new output directory when the input changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_dir is None:
            docs = store(stage(spark, docs, sf_dir))
        else:
            table = Table(spark, f"{output_dir}/{name}")
            if not table.exists():
                materialize_to_table(table, stage(spark, docs, sf_dir))
            docs = table.read()
    return docs
