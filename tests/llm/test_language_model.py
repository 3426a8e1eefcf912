"""Tests for the log-bilinear language model, validated against loop-based reference implementations."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tableferry.llm import language_model, log_bilinear, texts
from tableferry.llm.language_model import MIN_COUNT, score_texts, train_language_model
from tableferry.llm.log_bilinear import LogBilinearModel, train_log_bilinear
from tableferry.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import get_sample_path

TRAINING_TEXTS = [
    *(text for _, text in make_edge_case_rows()[:-1]),
    generate_text(5, 400),
    "The END. the end!!! ... " + "x" * 100,
]


def tokens(text: str | None) -> list[str | None]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), None]


TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokens(text))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, TRAINING_TEXTS),
        min_count=1400,
        ending_units=6,
        head_words=10,
    )


def test_scores_match_per_token_reference(spark, model):
    rows = [*make_edge_case_rows("unseen"), (1, TRAINING_TEXTS[-1]), (2, "never seen")]
    num_units = model.units.size
    total_tokens = sum(TOKEN_COUNTS.values())
    log_probs = model.network.log_probabilities(
        np.arange(num_units * num_units)
    ) / math.log(10)
    expected = []
    for doc_id, text in rows:
        words = tokens(text)
        units = [0, 0, *model.units.of_words(pa.array(words[:-1], pa.string())), 0]
        base_score = sum(
            math.log10(
                (TOKEN_COUNTS[word] + 1) / (total_tokens + len(TOKEN_COUNTS) + 1)
            )
            for word in words
        )
        score = sum(
            log_probs[first * num_units + second, unit]
            + math.log10((TOKEN_COUNTS[word] + 1) / model.unit_masses[unit])
            for word, first, second, unit in zip(
                words, units, units[1:], units[2:], strict=False
            )
        )
        expected.append(
            (
                doc_id,
                len(words),
                sum(word in TOKEN_COUNTS for word in words),
                base_score,
                score,
            )
        )

    def sort_rows(results) -> list[tuple]:
        return sorted(map(tuple, results), key=lambda row: (str(row[0]), row[4]))

    assert (model.tokens, model.distinct_tokens) == (total_tokens, len(TOKEN_COUNTS))
    scored_rows = (
        score_texts(create_documents_df_with_ids(spark, rows), model)
        .drop("perplexity")
        .collect()
    )
    assert sort_rows(scored_rows) == [pytest.approx(row) for row in sort_rows(expected)]


def test_token_probabilities_sum_to_one(model):
    words = [word for word in TOKEN_COUNTS if word]
    masses = np.bincount(
        model.units.of_words(pa.array(words)),
        [TOKEN_COUNTS[word] + 1 for word in words],
    )
    masses[0] = TOKEN_COUNTS[None] + 1
    masses[1 : 2 + len(model.units.endings)] += 1
    probs = (
        np.exp(model.network.log_probabilities(np.arange(model.units.size**2)))
        * masses
        / model.unit_masses
    )
    assert probs.sum(axis=1) == pytest.approx(1)


def test_contrastive_training_learns_from_both_context_positions(spark):
    first, second = np.divmod(np.arange(36)[:, None], 6)
    # The two context positions affect independent features of the target, so a log-bilinear model can fit this exactly.
    true_counts = np.where(np.arange(6) % 2 == first % 2, 8, 1) * np.where(
        np.arange(6) % 3 == second % 3, 3, 1
    )
    trigram_ids = np.repeat(np.arange(true_counts.size), true_counts.ravel())
    keys_df = spark.range(10_000).toDF("key")
    network = train_log_bilinear(
        keys_df,
        lambda shard: np.divmod(np.tile(trigram_ids, len(shard)), 6),
        true_counts.sum(0) * 10_000,
    )
    learned_probs = np.exp(network.log_probabilities(np.arange(36)))
    assert learned_probs == pytest.approx(
        true_counts / true_counts.sum(axis=1, keepdims=True), abs=0.02
    )


def test_distinguishes_words_with_same_suffix_as_context_and_target(spark):
    pairs = [f"a{i}xx b{i}xx" for i in range(300)]
    mismatched = [f"a{i}xx b{(i + 7) % 300}xx" for i in range(300)]
    model = train_language_model(create_documents_df(spark, pairs * 100))
    scored_rows = (
        score_texts(create_documents_df(spark, pairs + mismatched), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        seen.score > unseen.score
        for seen, unseen in zip(scored_rows[:300], scored_rows[300:], strict=True)
    )


def test_words_meeting_min_count_have_embeddings_and_exact_probabilities(spark):
    words = [f"w{i}" for i in range(17_000)]
    model = train_language_model(
        create_documents_df(
            spark, [" ".join(words)] * MIN_COUNT + ["rare"] * (MIN_COUNT - 1)
        )
    )
    assert sorted(model.units.words.to_pylist()) == sorted(words)

    num_units = model.units.size
    contexts = np.array([0, 5 * num_units + 9000, num_units * num_units - 1])
    log_probs = model.network.log_probabilities_of(
        np.repeat(contexts, num_units), np.tile(np.arange(num_units), 3)
    ).reshape(3, num_units)
    assert np.exp(log_probs).sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs, model.network.log_probabilities(contexts))


@pytest.mark.parametrize(("head_words", "candidates"), [(2, 3), (5, 104)])
def test_ranks_only_head_word_candidates(spark, monkeypatch, head_words, candidates):
    counts = Counter(
        {
            "x" * 100: 9,
            "a": 8,
            "c": 7,
            "b": 7,
            "d": 5,
            **{f"w{i}": 1 for i in range(100)},
        }
    )
    docs_df = create_documents_df(spark, [" ".join(counts.elements()), None, ""])
    original_limit = type(docs_df).limit
    row_counts_by_limit = {}

    def spy_limit(df, num_rows):
        row_counts_by_limit[num_rows] = df.count()
        return original_limit(df, num_rows)

    monkeypatch.setattr(type(docs_df), "limit", spy_limit)
    monkeypatch.setattr(language_model, "train_log_bilinear", lambda *_: None)
    head = train_language_model(docs_df, head_words=head_words).head
    assert head["word"].to_pylist() == ["a", "b", "c", "d", "w0"][:head_words]
    assert row_counts_by_limit[head_words] == candidates


def make_uniform_frequency_model(num_units: int, scale: float) -> LogBilinearModel:
    """Build a model with random embeddings and uniform unit frequencies."""
    rng = np.random.default_rng(0)
    num_nodes = log_bilinear._tree_levels(num_units)[-1][1]
    contexts, positions, targets = (
        scale * rng.standard_normal(shape, np.float32)
        for shape in [(num_units, 32), (64, 32), (num_nodes, 33)]
    )
    log_priors = np.full(num_nodes, -math.log(128), np.float32)
    return LogBilinearModel(
        contexts.astype(np.float16), positions, targets.astype(np.float16), log_priors
    )


def test_word_lookup_avoids_full_vocabulary_scan(spark, monkeypatch):
    words = [f"w{i}" for i in range(50_000)]
    units = train_language_model(
        create_documents_df(spark, [" ".join(words)]), min_count=1
    ).units
    original_index_in, scan_sizes = pc.index_in, []
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, value_set: scan_sizes.append(len(value_set))
        or original_index_in(values, value_set),
    )
    block = texts.split_words(pa.array(["w49999 w39999 unseen"]))
    unit_ids = units.of_words(block.vocabulary)
    assert max(scan_sizes, default=0) < len(words)

    first, second = (
        2 + units.words.to_pylist().index(word) for word in ("w49999", "w39999")
    )
    contexts, targets = units.trigrams(block, unit_ids)
    assert targets.tolist() == [first, second, 1, 0]
    assert contexts.tolist() == [
        0,
        first,
        first * units.size + second,
        second * units.size + 1,
    ]


def test_word_index_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        texts,
        "word_hashes",
        lambda words: pc.binary_length(words).to_numpy().astype(np.uint64),
    )
    index = texts.WordIndex(pa.array(["ab", "c", "de"]))
    assert index.places(pa.array(["de", "ab", "xy", "c", "long"])).tolist() == [
        2,
        0,
        -1,
        1,
        -1,
    ]


def test_fit_shard_copies_only_referenced_embeddings():
    network = make_uniform_frequency_model(1 << 18, 0.1)
    examples = np.arange(1000)
    squared_gradients = [np.ones(len(weights), np.float32) for weights in network[:-1]]
    tracemalloc.start()
    log_bilinear._fit_shard(network, squared_gradients, 0, examples, examples, 25)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < network.target_vectors.nbytes / 2


def test_shard_updates_use_int16_indices_and_omit_unused_squared_gradients(
    spark, monkeypatch
):
    original_apply = GroupedData.applyInArrow
    updates_by_round = []

    def spy_apply(grouped_data, func, schema):
        if func is log_bilinear._average_updates:
            updates_by_round.append(grouped_data._df.toArrow())
        return original_apply(grouped_data, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    units = np.array([0, 4095, 4096, 70_000])
    network = train_log_bilinear(
        spark.range(8).toDF("key"), lambda shard: (units, units), np.ones(70_001)
    )
    assert [updates["squares"].null_count for updates in updates_by_round] == [
        0,
        0,
        0,
        len(updates_by_round[-1]),
    ]
    assert all(
        updates["places"].type.value_type == pa.int16() for updates in updates_by_round
    )
    assert (
        network.target_vectors[units].any(axis=1).all()
        and not network.target_vectors[4224:69_888].any()
    )


@pytest.mark.parametrize("spread", [0.3, 3])
def test_probabilities_are_exact_for_duplicate_examples_and_extreme_scores(spread):
    network = make_uniform_frequency_model(300, spread)
    contexts, targets = np.random.default_rng(1).integers([5, 300], size=(4000, 2)).T
    expected = network.log_probabilities(np.arange(5))[contexts, targets]
    # Scores reach the thousands, where float32 resolution is about 1e-4.
    assert network.log_probabilities_of(contexts, targets) == pytest.approx(
        expected, rel=1e-4, abs=1e-4
    )


def test_scoring_reads_each_text_once(spark, model):
    read_count = spark.sparkContext.accumulator(0)
    docs_df = create_documents_df(spark, ["the end", "never seen"])
    instrumented_df = spark.createDataFrame(
        docs_df.rdd.map(lambda row: read_count.add(1) or row), docs_df.schema
    )
    assert len(score_texts(instrumented_df, model).collect()) == read_count.value == 2


def test_handles_empty_input(spark, model):
    (row,) = score_texts(
        create_documents_df(spark, ["a b"]),
        train_language_model(create_documents_df(spark, [])),
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
    assert score_texts(create_documents_df(spark, []), model).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_texts(spark):
    scores_df = language_model_scores(spark, get_sample_path("sf0.01")).filter(
        "held_out"
    )
    assert (
        scores_df.select(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.95
    )
