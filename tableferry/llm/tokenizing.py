"""Tokenize batches of texts with a pretrained tokenizer."""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tableferry.llm.texts import lengths_to_offsets, concat_ranges, split_words

# Size limit of the per-task word cache, and the number of words per tokenizer call.
_CACHE_WORDS = 600_000
_WORDS_PER_CALL = 128

# Words made of these letters can skip normalization and pre-tokenization, which cost as much as the model itself.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = f"^[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = " It's  a\tProbe, ,\r\n\x0bof 12 WORDS.\x0c. Élan" + string.punctuation

# A ragged array: the flattened token ids and the length of each sequence.
RaggedTokenIds = tuple[np.ndarray, np.ndarray]


class BlockTokenizer:
    """Produces the same ids as ``encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that lowercases, drops whitespace and splits off punctuation encodes a word the same way in any
    context. Such tokenizers are detected with a probe text and encode each distinct word only once, which is many
    times faster. Other tokenizers fall back to encoding each full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

        model = self._tokenizer.model
        self._bare_model = Tokenizer(model)
        self._bare_model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._spellings = {
            ord(letter): "".join(
                self._tokenizer.encode(letter, add_special_tokens=False).tokens
            ).removesuffix(suffix)
            for letter in _LATIN_LETTERS
        }
        by_word = self._tokenize_by_word(pa.array([_PROBE_TEXT]))
        by_text = _encode(self._tokenizer, [_PROBE_TEXT])
        self.works_by_word = np.array_equal(by_word[0], by_text[0])

    def tokenize(self, texts: pa.Array) -> RaggedTokenIds:
        """Return the flattened token ids of all texts and the token count of each text."""
        if self.works_by_word:
            return self._tokenize_by_word(texts)
        return _encode(self._tokenizer, texts.to_pylist())

    def _tokenize_by_word(self, texts: pa.Array) -> RaggedTokenIds:
        words = split_words(texts.cast(pa.string()))
        stems = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LATIN_LETTERS)
        spaced = pc.binary_join_element_wise(pc.ascii_lower(stems), suffixes, " ")
        parts = split_words(
            pc.if_else(
                pc.match_substring_regex(stems, _LATIN_WORD_PATTERN),
                spaced,
                words.vocabulary,
            )
        )
        cache_indices = self._remember(parts.vocabulary)
        word_token_ids = _concat_token_ids(
            self._known_ids, cache_indices[parts.codes], parts.counts
        )
        return _concat_token_ids(word_token_ids, words.codes, words.counts)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), _encode(
            self._tokenizer, []
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing."""
        if len(self._known_words) > _CACHE_WORDS:
            self._forget()
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for use_fast_path in (True, False):
            misses = np.flatnonzero((cache_indices < 0) & (is_latin == use_fast_path))
            cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
            texts = words.take(misses).to_numpy(zero_copy_only=False).tolist()
            ids = (
                self._encode_plain(texts)
                if use_fast_path
                else _encode(self._tokenizer, texts)
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = tuple(
                map(np.concatenate, zip(self._known_ids, ids, strict=True))
            )
        return cache_indices

    def _encode_plain(self, words: list[str]) -> RaggedTokenIds:
        """Encode space-joined batches of words with the bare model, then split the ids at end-of-word tokens."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        normalized = [
            " ".join(words[start : start + _WORDS_PER_CALL]).translate(self._spellings)
            for start in starts
        ]
        ids, _ = _encode(self._bare_model, normalized)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else _encode(self._tokenizer, words)
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> RaggedTokenIds:
    """Encode texts one at a time, because batch encoding would spawn threads beyond the task's single core."""
    sequences = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return np.fromiter(chain.from_iterable(sequences), np.uint32), np.fromiter(
        map(len, sequences), np.int64
    )


def _concat_token_ids(
    sequences: RaggedTokenIds, codes: np.ndarray, counts: np.ndarray
) -> RaggedTokenIds:
    """Concatenate sequences so that output ``i`` joins those indexed by the next ``counts[i]`` entries of ``codes``."""
    ids, lengths = sequences
    selected_lengths = lengths[codes]
    return ids[
        concat_ranges(lengths_to_offsets(lengths)[codes], selected_lengths)
    ], np.diff(lengths_to_offsets(selected_lengths)[lengths_to_offsets(counts)])
