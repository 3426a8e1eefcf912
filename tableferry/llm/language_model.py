"""Score texts with a log-bilinear language model over an open vocabulary.

The neural model predicts a token's *unit* from the two preceding units. A unit is the end-of-text marker, a word that
meets the minimum training count, or the suffix of a rarer word. Within a suffix unit, a word's probability is its
share of the add-one smoothed counts, with one extra count reserved for unseen words. Both factors are normalised, and
so is their product.

Counting and training use the full corpus, and the number of units grows with it. Word counts stay in a distributed
table; only the unit masses (smoothed counts) and a bounded head of the most frequent words are broadcast. These cover
every hot key, so the join on the remaining words is not skewed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.log_bilinear import LogBilinearModel, train_log_bilinear
from tableferry.llm.texts import (
    WordIndex,
    Words,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    row_key,
    split_words,
    build_struct_array,
    iter_text_blocks,
    whole_text,
)
from tableferry.scratch import shuffles_released, stage, stage_observed

# Longer words are never broadcast, which bounds the head in bytes as well as in words.
MAX_HEAD_WORD_BYTES = 64
ENDING_CHARS = 2
MIN_COUNT = 5

_END, _OTHER, _FIRST_ENDING = 0, 1, 2

# A task aggregates and flushes its per-block counts once it has buffered this many rows.
_COUNT_BUFFER_ROWS = 1 << 20

# Block size multiplier for scoring. Larger blocks reuse each class's vectors across more tokens.
_SCORING_BLOCK_SCALE = 3

_RARE_WORD_TYPE = pa.struct({"word": pa.string(), "times": pa.int64()})
_PARTIAL_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "rare_tokens": pa.int64(),
        "head_log_counts": pa.float64(),
        "unit_log_shares": pa.float64(),
        "rare_words": pa.list_(_RARE_WORD_TYPE),
    }
)


class UnitVocabulary(NamedTuple):
    """The words and suffixes that have their own unit IDs."""

    word_index: WordIndex
    endings: list[str]

    @property
    def words(self) -> pa.Array:
        """The words, ordered by unit ID."""
        return self.word_index.words

    @property
    def first_word(self) -> int:
        """The first word's unit ID. Lower IDs are end-of-text, the fallback for unlisted suffixes, and the suffixes."""
        return _FIRST_ENDING + len(self.endings)

    @property
    def size(self) -> int:
        """The number of units."""
        return self.first_word + len(self.words)

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the unit ID of each word."""
        unit_ids = self.word_index.places(words) + self.first_word
        rare_indices = np.flatnonzero(unit_ids < self.first_word)
        suffixes = pc.utf8_slice_codeunits(
            pc.ascii_rtrim(words.take(rare_indices), string.punctuation), -ENDING_CHARS
        )
        suffix_ids = pc.add(
            pc.index_in(suffixes, pa.array(self.endings, words.type)), _FIRST_ENDING
        )
        unit_ids[rare_indices] = suffix_ids.fill_null(_OTHER).to_numpy()
        return unit_ids

    def trigrams(
        self, words: Words, word_units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and unit ID of every token in a block, given the unit IDs of its vocabulary.

        Each text starts with two end-of-text markers as its context.
        """
        offsets = lengths_to_offsets(words.counts + 1)
        unit_ids = np.insert(
            word_units.take(words.codes), np.cumsum(words.counts), _END
        )
        lag1 = np.roll(unit_ids, 1)
        lag2 = np.roll(lag1, 1)
        lag2[offsets[:-1]] = _END
        return lag2.astype(np.int64) * self.size + lag1, unit_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``(word, count)`` rows, and ``head`` holds the most frequent ones."""

    vocabulary: DataFrame
    head: pa.Table
    texts: int
    tokens: int
    distinct_tokens: int
    shared_units: Broadcast[UnitVocabulary]
    unit_masses: np.ndarray
    shared_network: Broadcast[LogBilinearModel]

    @property
    def units(self) -> UnitVocabulary:
        """The unit vocabulary, loaded lazily from its broadcast variable."""
        return self.shared_units.value

    @property
    def network(self) -> LogBilinearModel:
        """The network, loaded lazily from its broadcast variable."""
        return self.shared_network.value


def train_language_model(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    ending_units: int = 128,
    head_words: int = 1 << 18,
) -> LanguageModel:
    """Train on all rows of ``docs``. Tokens are ASCII-lowercased words followed by one end-of-text marker.

    Every word seen at least ``min_count`` times gets its own vectors, with no cap on the number of such words. The
    network is fitted to every token in its context. If ``docs`` is empty, the model scores all tokens as unseen.
    """
    word, count = F.col("word"), F.col("count")
    with shuffles_released(docs.sparkSession):
        vocabulary, metrics = stage_observed(
            _count_keys(docs, _word_counts, "string").withColumnRenamed("key", "word"),
            words=F.coalesce(F.sum(count), F.lit(0)),
            distinct=F.count("*"),
        )
    # Sort by reversed word so that words in the same network class have similar suffixes.
    frequent_words = (
        vocabulary.filter(count >= min_count).orderBy(F.reverse(word)).toArrow()
    )

    short_words = vocabulary.filter(F.octet_length(word) <= MAX_HEAD_WORD_BYTES)
    # Without this prefilter, every partition would send its own top head_words rows to a single task.
    candidates = short_words.filter(
        count >= _head_count_lower_bound(frequent_words, head_words)
    )
    head = candidates.orderBy(count.desc(), word).limit(head_words).toArrow()

    suffix = F.right(F.rtrim(word, F.lit(string.punctuation)), F.lit(ENDING_CHARS))
    suffixes = (
        vocabulary.filter(count < min_count)
        .groupBy(suffix.alias("ending"))
        .agg(F.sum(count + 1).alias("mass"))
        .orderBy(F.desc("mass"), "ending")
        .take(ending_units)
    )
    units = UnitVocabulary(
        WordIndex(frequent_words["word"].combine_chunks()),
        [row.ending for row in suffixes],
    )

    n_texts = docs.count()
    masses = np.concatenate(
        [
            [n_texts + 1, 0, *(row.mass for row in suffixes)],
            frequent_words["count"].to_numpy() + 1,
        ]
    )
    masses[_OTHER] = (
        metrics["words"] + metrics["distinct"] - masses[_FIRST_ENDING:].sum()
    )
    masses[_OTHER : _FIRST_ENDING + len(suffixes)] += 1

    units_bc = docs.sparkSession.sparkContext.broadcast(units)

    def extract_trigrams(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = _tokens(shard["text"].combine_chunks())
        return units_bc.value.trigrams(words, units_bc.value.of_words(words.vocabulary))

    keyed_docs = docs.select(
        F.xxhash64(row_key()).alias("key"), whole_text().alias("text")
    )
    network_bc = docs.sparkSession.sparkContext.broadcast(
        train_log_bilinear(keyed_docs, extract_trigrams, masses)
    )
    n_tokens = metrics["words"] + n_texts
    n_distinct_tokens = metrics["distinct"] + (n_texts > 0)
    return LanguageModel(
        vocabulary,
        head,
        n_texts,
        n_tokens,
        n_distinct_tokens,
        units_bc,
        masses,
        network_bc,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each row, dropping other columns.

    ``score`` is the model's log10 probability of the text, and ``base_score`` that of an add-one unigram model.
    ``n_known`` counts the tokens seen in training. A null or empty text has one token, the end-of-text marker.
    """
    # Counts for words with their own unit can be derived from the unit masses, so broadcast only the rest of the head.
    head = model.head.filter(
        model.units.word_index.places(model.head["word"].combine_chunks()) < 0
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    head_bc = broadcast(
        (
            WordIndex(head["word"].combine_chunks()),
            np.append(head["count"].to_numpy(), 0),
        )
    )
    masses_bc = broadcast(model.unit_masses)
    units_bc = model.shared_units
    network_bc = model.shared_network

    def score_block(texts: pa.Array) -> pa.Array:
        units = units_bc.value
        network = network_bc.value
        masses = masses_bc.value
        words, (head_index, head_counts) = _tokens(texts), head_bc.value
        word_units = units.of_words(words.vocabulary)
        counts = masses[word_units] - 1
        non_unit_indices = np.flatnonzero(word_units < units.first_word)
        counts[non_unit_indices] = head_counts[
            head_index.places(words.vocabulary.take(non_unit_indices))
        ]

        log_probabilities = network.log_probabilities_of(
            *units.trigrams(words, word_units)
        ) / math.log(10)
        row_ids = lengths_to_parent_indices(words.counts)
        is_rare = (counts == 0)[words.codes]
        log_masses = np.bincount(
            row_ids, np.log10(masses[word_units])[words.codes], len(texts)
        ) + np.log10(masses[_END])
        pair_keys, pair_counts = np.unique(
            row_ids[is_rare] << 32 | words.codes[is_rare], return_counts=True
        )
        rare_words = build_struct_array(
            _RARE_WORD_TYPE, words.vocabulary.take(pair_keys & 0xFFFFFFFF), pair_counts
        )
        return build_struct_array(
            _PARTIAL_SCORES_TYPE,
            words.counts + 1,
            np.bincount(row_ids[is_rare], minlength=len(texts)),
            np.bincount(row_ids, np.log10(counts + 1)[words.codes], len(texts)),
            np.add.reduceat(
                log_probabilities, lengths_to_offsets(words.counts + 1)[:-1]
            )
            - log_masses,
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(pair_keys >> 32, minlength=len(texts))),
                rare_words,
            ),
        )

    result = map_texts(
        lambda: score_block, _PARTIAL_SCORES_TYPE, block_scale=_SCORING_BLOCK_SCALE
    )
    partial_scores = stage(
        docs.select(row_key().alias("key"), result.alias("result")).select(
            "key", "result.*"
        )
    )

    # Use means rather than sums so that duplicate rows do not change the result.
    occurrences = F.col("times")
    count = F.coalesce("count", F.lit(0))
    rare_means = (
        partial_scores.select("key", F.inline("rare_words"))
        .join(model.vocabulary, "word", "left")
        .groupBy("key")
        .agg(
            (F.sum(occurrences * F.log10(count + 1)) / F.sum(occurrences)).alias(
                "mean_log_count"
            ),
            (F.sum(occurrences * F.sign(count)) / F.sum(occurrences)).alias(
                "known_share"
            ),
        )
    )
    n_tokens = F.col("n_tokens")
    rare_tokens = F.col("rare_tokens")
    n_unknown = (
        rare_tokens
        - F.round(rare_tokens * F.col("known_share")).cast("bigint")
        + int(model.texts == 0)
    )
    log_counts = (
        F.col("head_log_counts")
        + rare_tokens * F.col("mean_log_count")
        + math.log10(model.texts + 1)
    )
    score = log_counts + F.col("unit_log_shares")
    return (
        partial_scores.join(rare_means, "key", "left")
        .fillna(0.0, ["mean_log_count", "known_share"])
        .select(
            "key.doc_id",
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
    )


def _head_count_lower_bound(vocabulary_subset: pa.Table, head_words: int) -> int:
    """Return a lower bound on the count of any head word, derived from a subset of the vocabulary."""
    is_short = pc.less_equal(
        pc.binary_length(vocabulary_subset["word"]), MAX_HEAD_WORD_BYTES
    )
    counts = vocabulary_subset["count"].filter(is_short).to_numpy()
    return int(np.sort(counts)[-head_words]) if 0 < head_words <= len(counts) else 0


def _tokens(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _word_counts(words: Words) -> tuple[pa.Array, np.ndarray]:
    return words.vocabulary, np.bincount(words.codes, minlength=len(words.vocabulary))


def _count_keys(
    docs: DataFrame,
    count_block: Callable[[Words], tuple[pa.Array, np.ndarray]],
    key_type: str,
) -> DataFrame:
    """Aggregate per-block keys and counts into ``(key, count)`` totals over all texts."""

    def sum_by_key(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(count_batches)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for texts in iter_text_blocks(batch["text"]):
                buffer.append(
                    pa.record_batch(list(count_block(_tokens(texts))), ["key", "count"])
                )
                if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
                    yield from sum_by_key(buffer)
                    buffer = []
        if buffer:
            yield from sum_by_key(buffer)

    partial_counts = docs.select(whole_text().alias("text")).mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
