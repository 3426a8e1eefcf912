"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All stages
except the last preserve their input columns, including any extra ones. Every stage accepts empty input, and no
stage truncates text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.decontamination import drop_contaminated, find_benchmark_items
from tableferry.llm.jaccard import drop_near_duplicates
from tableferry.llm.languages import identify_languages, train_dictionaries
from tableferry.llm.queries import held_out, pack_for_training, read_corpus_table
from tableferry.llm.secrets import redact_secrets
from tableferry.scratch import stage, stage_with_cleanup


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified: null text, text without letters, ties and near-ties.

    The language dictionaries are trained on the input's ``lang`` column. Duplicate rows are kept or dropped together.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    identified_df = identify_languages(
        nested_df, train_dictionaries(docs.filter(~held_out()))
    )
    return identified_df.filter(~F.col("rejected")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the smallest id per cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item or a near-duplicate of one. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. All rows are kept, and nulls are preserved."""
    redacted_df = redact_secrets(docs.select("text", F.struct("*").alias("row")))
    text, row = F.col("text"), F.col("row")
    n_chars = F.when(text != row["text"], F.length(text)).otherwise(row["n_chars"])
    return redacted_df.select(
        row.withField("text", text).withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, one row per chunk. Null or empty text becomes a single EOS token."""
    return pack_for_training(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, transform in STAGES[:-1]:
            docs = stage(transform(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_with_cleanup(spark, run_stages)
