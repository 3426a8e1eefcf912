"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)`` and
``benchmark (item_id, text)``. Models are trained on a deterministic split of the documents. The remaining rows are
flagged as ``held_out`` in the output, so that accuracy can be evaluated for any run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import pii, secrets
from tableferry.llm.decontamination import find_benchmark_items
from tableferry.llm.jaccard import near_duplicate_groups
from tableferry.llm.language_model import score_texts, train_language_model
from tableferry.llm.languages import identify_languages, train_dictionaries
from tableferry.llm.license_notices import common_notices
from tableferry.llm.licenses import list_licenses
from tableferry.llm.packing import pack_documents, resolve_tokenizer_path
from tableferry.llm.pii_examples import generate_synthetic_examples
from tableferry.llm.quality import score_quality, train_quality_model
from tableferry.llm.spans import PATTERN, Rule
from tableferry.llm.texts import row_key

QUALITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag held-out documents by the CRC-32 of their id. A null id yields null and is also excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and matches as ``item:start:end:edits``."""
    docs = read_corpus_table(spark, folder)
    matches_by_doc = (
        find_benchmark_items(docs, read_corpus_table(spark, folder, "benchmark"))
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.array_sort(
                F.collect_list(F.struct("item_id", "start", "end", "edits"))
            ).alias("matches")
        )
    )
    matches = F.col("matches")
    return (
        docs.select(row_key().alias("key"))
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            matches.isNotNull().alias("contaminated"),
            F.coalesce(F.array_size(matches), F.lit(0)).cast("bigint").alias("n_items"),
            _format_struct_array(matches, "item_id", "start", "end", "edits").alias(
                "matches"
            ),
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and predicted label."""
    docs = read_corpus_table(spark, folder)
    model = train_quality_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out(), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the plaintext matches only."""
    return _summarize_findings(
        secrets.find_secrets(read_corpus_table(spark, folder)), "secrets", secrets.RULES
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the log-bilinear model and a unigram baseline."""
    docs = read_corpus_table(spark, folder)
    is_held_out = held_out(folds=7, fold=2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the regex matches only."""
    tagger = pii.train_pii_tagger(generate_synthetic_examples(spark))
    return _summarize_findings(
        pii.find_pii(read_corpus_table(spark, folder), tagger), "pii", pii.RULES
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return pack_for_training(read_corpus_table(spark, folder)).drop("token_ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production tokenizer and return the chunks with their token ids and CRC-32 checksums."""
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its near-duplicate connected component."""
    return near_duplicate_groups(read_corpus_table(spark, folder))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and the containment score of the best match."""
    return list_licenses(
        read_corpus_table(spark, folder), common_notices(spark)
    ).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its score margin and a flag for low-confidence predictions."""
    docs = read_corpus_table(spark, folder)
    predictions = identify_languages(docs, train_dictionaries(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def _format_struct_array(entries: Column, *fields: str) -> Column:
    """Format an array of structs as a string of comma-separated entries with colon-separated fields."""
    return F.concat_ws(
        ",",
        F.transform(
            entries, lambda entry: F.concat_ws(":", *(entry[name] for name in fields))
        ),
    )


def _summarize_findings(
    scanned_docs: DataFrame, spans_col: str, rules: Sequence[Rule]
) -> DataFrame:
    pattern_spans = F.filter(spans_col, lambda span: span["found_by"] == PATTERN)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned_docs.select(
        "doc_id",
        *(count_matches(rule.kind) for rule in rules),
        F.sha2(_format_struct_array(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(F.col(spans_col), "kind", "start", "end").alias("spans"),
    )
