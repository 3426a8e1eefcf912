"""Identify a text's language by finding the language dictionary that compresses it best.

Each language has a zstandard raw-content dictionary built from labelled text. Texts are case-folded and stripped of
digits and symbols first, so that classification depends on words rather than markup. Repetitive text compresses well
with any dictionary, so ambiguous texts are reclassified after deduplicating their words. Identification runs in one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm.texts import (
    BlockFunction,
    FoldedTexts,
    build_struct_array,
    whole_text,
    with_text_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_AMBIGUITY_MARGIN = 0.15

# A frame's first match costs more than matching a word saves. This prefix absorbs that overhead; without it, short
# texts would all be stored uncompressed.
_PADDING_PREFIX = bytes(64) + b" "

_LETTER = r"\p{L}"
_LETTERS_AND_MARKS = "LM"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 1000, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build one dictionary per non-null ``lang``, sampling at most ``excerpts`` texts per language.

    Each excerpt is the middle ``excerpt_chars`` characters of a text, which avoids headers and footers. Excerpts are
    hashed into ``excerpts`` buckets, and each bucket keeps the one with the smallest hash. This avoids shuffling a
    whole language to one task, makes the sample independent of row order and partitioning, and removes duplicates.
    The total dictionary size is bounded by the two parameters and ``MAX_LANGUAGES``. Dictionaries are ordered by
    descending row count, then by language name.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull())
    languages = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise RequestError(f"lang has more than {MAX_LANGUAGES} distinct values")

    text = whole_text()
    excerpt_hash = F.xxhash64("excerpt")
    excerpt_start = (
        F.greatest(((F.length(text) - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    sampled_excerpts = (
        labelled_docs.filter(text.rlike(_LETTER))
        .select(
            "lang", F.substring(text, excerpt_start, excerpt_chars).alias("excerpt")
        )
        .groupBy("lang", F.pmod(excerpt_hash, F.lit(excerpts)))
        .agg(F.min(F.struct(excerpt_hash.alias("rank"), "excerpt")).alias("first"))
        .select("lang", "first.*")
    )
    samples: dict[str, list[str]] = {row.lang: [] for row in languages}
    for lang, _, excerpt in sorted(sampled_excerpts.collect()):
        samples[lang].append(excerpt)
    return {
        lang: FoldedTexts(texts, _LETTERS_AND_MARKS).joined.encode()
        for lang, texts in samples.items()
        if texts
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns to ``docs``.

    ``lang_pred`` is the language with the smallest compressed size; ties go to the earlier dictionary. ``score`` is
    its margin: the fraction of bytes saved relative to the runner-up, which may be the no-dictionary baseline. A text
    is ``rejected`` if the margin is below ``min_margin``, as with ties, evenly mixed languages and unknown scripts.
    If a text is null or has no letters, or there are no dictionaries, the result is ``und``, rejected, with score 0.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def build_classifier() -> BlockFunction:
        labels = np.array([*dictionaries_bc.value, UNDETERMINED], object)
        compressors = [
            _build_compressor(content)
            for content in (*dictionaries_bc.value.values(), b"")
        ]

        def classify_block(texts: pa.Array) -> pa.Array:
            lang_ids = np.full(len(texts), -1)
            margins = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            if dictionaries_bc.value and has_letter.any():
                lang_ids[has_letter], margins[has_letter] = _classify_texts(
                    texts.filter(has_letter).to_pylist(), compressors
                )
            return build_struct_array(
                _PREDICTION_TYPE,
                labels[lang_ids],
                margins,
                (lang_ids < 0) | (margins < min_margin),
            )

        return classify_block

    return with_text_fields(docs, build_classifier, _PREDICTION_TYPE)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a match-only compressor with a minimal header and a hash table large enough for a dictionary.

    Setting a target length makes the fast strategy store literals uncompressed. Entropy coding would favour
    languages with small alphabets regardless of the dictionary, which would distort the margins.
    """
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        window_log=20,
        hash_log=17,
        write_content_size=False,
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=params)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _classify_texts(
    texts: list[str], compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best dictionary index and margin, rescoring ambiguous texts on their distinct words."""
    normalised_texts = FoldedTexts(texts, _LETTERS_AND_MARKS).texts()
    lang_ids, margins = _select_best_dictionary(normalised_texts, compressors)
    ambiguous_rows = np.flatnonzero(margins < _AMBIGUITY_MARGIN)
    deduplicated_texts = [
        " ".join(dict.fromkeys(normalised_texts[row].split(" ")))
        for row in ambiguous_rows
    ]
    lang_ids[ambiguous_rows], margins[ambiguous_rows] = _select_best_dictionary(
        deduplicated_texts, compressors
    )
    return lang_ids, margins


def _select_best_dictionary(
    texts: list[str], compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best dictionary index and its margin for each normalised text.

    The last compressor is the no-dictionary baseline and is never selected.
    """
    sizes = np.zeros((len(texts), len(compressors)))
    text_frames = [_split_into_frames(text.encode()) for text in texts]
    for column, compressor in enumerate(compressors):
        sizes[:, column] = [
            sum(len(compressor.compress(frame)) for frame in frames)
            for frames in text_frames
        ]
    rows = np.arange(len(texts))
    lang_ids = sizes[:, :-1].argmin(axis=1)
    best_sizes = sizes[rows, lang_ids]
    sizes[rows, lang_ids] = np.inf
    return lang_ids, np.maximum(1 - best_sizes / sizes.min(axis=1), 0)


def _split_into_frames(data: bytes, size: int = 4096) -> list[bytes]:
    """Split ``data`` into padded frames, so that a long text does not match against itself and lose its margin."""
    return [
        _PADDING_PREFIX + data[start : start + size]
        for start in range(0, max(len(data), 1), size)
    ]
