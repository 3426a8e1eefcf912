"""Detect PII with strict regex rules and a conditional random field (CRF) over word shapes.

The rules match well-formed e-mail addresses, IP addresses, card numbers and international phone numbers. The CRF
tags every word of every line and adds what the rules miss: national phone formats, obfuscated addresses, IPv6, and
mistyped or partly masked card numbers. Detection runs in a single pass without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.crf import EDGE, NO_ATTRIBUTE, Crf, train_crf, build_context_windows
from tableferry.llm.spans import (
    MASK,
    Rule,
    Span,
    prefilter_texts,
    with_spans,
    with_spans_masked,
)
from tableferry.llm.texts import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
    whole_text,
)

TAGGER = "tagger"


def _extract_digits(match: re.Match[str]) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match[str]) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: re.Match[str]) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# In the email and IP patterns, the second alternative consumes a failed run so it is not retried at every position.
RULES = (
    Rule(
        "email",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
        ),
        lambda match: bool(match[1]),
    ),
    Rule(
        "ip",
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        lambda match: bool(match[1]) and _is_ip(match),
    ),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    Rule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)

# Prefiltering by line is safe: no match spans lines, and every match contains one of these characters.
_PREFILTER_PATTERN = "[@0-9]"

_WORD = re.compile(r"[^\x20\x09-\x0d]+")
_OPENERS, _CLOSERS = "\"'<", "\"'>.,;:!?"
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(0xC0, 0x100)),
    b"X" * 26 + b"x" * 26 + b"9" * 10 + b"x" * 64,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_ATTRIBUTES_PER_WORD = 8

# Words and shapes below this training frequency get no weights, so the model falls back to coarser attributes.
_MIN_OCCURRENCES = 5


class PiiTagger(NamedTuple):
    """A trained BIO tagger. State 0 is outside any span; kind ``i`` uses ``2i + 1`` (begin) and ``2i + 2`` (inside)."""

    kinds: list[str]
    attribute_numbers: dict[str, int]
    crf: Crf

    def tag(self, lines: pa.Array) -> Iterator[tuple[int, Span]]:
        """Decode the most likely state sequence of each line and yield ``(line index, span)`` pairs."""
        words = split_words(lines)
        if not self.kinds or not len(words.codes):
            return
        cue_words = [
            name.removeprefix("word ")
            for name in self.attribute_numbers
            if name.startswith("word ")
        ]
        word_types, attribute_names = _word_types(words.vocabulary, cue_words)
        attributes = _encode_attributes(attribute_names, self.attribute_numbers)
        emissions = self.crf.emissions(
            attributes, build_context_windows(word_types[words.codes], words.counts)
        )
        states = self.crf.decode(emissions, words.counts)
        offsets = lengths_to_offsets(words.counts)
        for line_idx in np.unique(
            lengths_to_parent_indices(words.counts)[states > 0]
        ).tolist():
            for span in self._spans(
                lines[line_idx].as_py(),
                states[offsets[line_idx] : offsets[line_idx + 1]].tolist(),
            ):
                yield line_idx, span

    def _spans(self, line: str, states: list[int]) -> Iterator[Span]:
        spans: list[Span] = []
        for word, state in zip(_WORD.finditer(line), states, strict=True):
            if state % 2:
                spans.append(Span(self.kinds[state // 2], *word.span(), TAGGER))
            elif state:
                spans[-1] = spans[-1]._replace(end=word.end())
        for span in spans:
            start = span.end - len(line[span.start : span.end].lstrip(_OPENERS))
            if value := line[start : span.end].rstrip(_CLOSERS):
                yield span._replace(start=start, end=start + len(value))


def train_pii_tagger(examples_df: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Train a tagger on at most ``max_examples`` distinct ``(text, spans)`` rows, sampled by hash.

    Each text should be about one line long. A span is ``(kind, start, end)`` and may be of any kind. Null texts and
    spans with a null field are ignored. If the training data has no spans, the tagger detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span["end"])
    )
    rows = examples_df.select(
        whole_text().alias("text"), valid_spans.alias("spans")
    ).distinct()
    rows = rows.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    kinds = sorted({span.kind for row in rows for span in row.spans or []})
    states = np.array(
        [
            state
            for row in rows
            for state in _spans_to_states(row.text, row.spans or [], kinds)
        ],
        np.intp,
    )

    words = split_words(pa.array([row.text for row in rows], pa.string()))
    word_counts = Counter(_spellings(words.vocabulary).take(words.codes).to_pylist())
    # Numbers and single letters use only shape attributes; memorizing their values would not generalize.
    cue_words = [
        word
        for word, count in word_counts.items()
        if count >= _MIN_OCCURRENCES and re.fullmatch(r"\D{2,}", word)
    ]
    word_types, attribute_names = _word_types(words.vocabulary, cue_words)
    token_types = word_types[words.codes]
    attribute_counts = Counter(
        chain.from_iterable(attribute_names[word_type] for word_type in token_types)
    )
    frequent_attributes = sorted(
        name for name, count in attribute_counts.items() if count >= _MIN_OCCURRENCES
    )
    attribute_ids = {
        name: attribute_id
        for attribute_id, name in enumerate(frequent_attributes, EDGE + 1)
    }

    from_state, to_state = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1)
    )
    return PiiTagger(
        kinds,
        attribute_ids,
        train_crf(
            _encode_attributes(attribute_names, attribute_ids),
            token_types,
            states,
            words.counts,
            allowed_transitions,
        ),
    )


def find_pii(docs_df: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii`` column: an array of ``(kind, start, end, found_by)`` ordered by kind and then start.

    Every valid match of ``RULES`` is included, with ``found_by`` set to ``pattern``. Spans from ``tagger`` are added
    unless they overlap a rule match of the same kind. Null and empty texts get an empty array, and duplicate rows are
    scanned independently. When two paths tie, the tagger picks the one that leaves the later word outside any span.
    """
    return with_spans(docs_df, "pii", partial(pii_in, tagger=tagger))


def redact_pii(docs_df: DataFrame, tagger: PiiTagger, mask: str = MASK) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with ``mask``. All rows are kept, and null texts stay null."""
    return with_spans_masked(docs_df, partial(pii_in, tagger=tagger), mask)


def pii_in(texts: pa.Array, tagger: PiiTagger) -> list[list[Span]]:
    """Return the PII spans for each text in a block."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    lines_per_text = split_texts.value_lengths().to_numpy()
    candidate_lines = prefilter_texts(lines, _PREFILTER_PATTERN)
    line_spans = [
        (line_idx, span)
        for line_idx, text in candidate_lines
        for rule in RULES
        for span in rule.find(text)
    ]
    matched_positions = {
        (line_idx, span.kind, pos)
        for line_idx, span in line_spans
        for pos in range(span.start, span.end)
    }
    for line_idx, span in tagger.tag(lines):
        if matched_positions.isdisjoint(
            (line_idx, span.kind, pos) for pos in range(span.start, span.end)
        ):
            line_spans.append((line_idx, span))

    text_indices = lengths_to_parent_indices(lines_per_text)
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets_in_text = (
        line_starts[:-1] - line_starts[lengths_to_offsets(lines_per_text)[text_indices]]
    )
    kinds = [*(rule.kind for rule in RULES), *tagger.kinds]
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for line_idx, span in sorted(
        line_spans,
        key=lambda entry: (kinds.index(entry[1].kind), entry[0], entry[1].start),
    ):
        offset = int(offsets_in_text[line_idx])
        spans_by_text[text_indices[line_idx]].append(
            span._replace(start=span.start + offset, end=span.end + offset)
        )
    return spans_by_text


def _spans_to_states(text: str, spans: list, kinds: list[str]) -> Iterator[int]:
    """Yield the BIO state of each word in a labelled text."""
    previous_span = None
    for word in _WORD.finditer(text):
        span = next(
            (
                span
                for span in spans
                if span.start < word.end() and word.start() < span.end
            ),
            None,
        )
        yield (
            0
            if span is None
            else 2 * kinds.index(span.kind) + 1 + (span is previous_span)
        )
        previous_span = span


def _encode_attributes(
    attribute_names: list[tuple[str, ...]], attribute_ids: dict[str, int]
) -> np.ndarray:
    attributes = [
        attribute_ids.get(name, NO_ATTRIBUTE)
        for name in chain.from_iterable(attribute_names)
    ]
    return np.array(attributes, np.intp).reshape(-1, _ATTRIBUTES_PER_WORD)


def _spellings(words: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_rtrim(words, _CLOSERS))


def _word_types(
    words: pa.Array, cue_words: list[str]
) -> tuple[np.ndarray, list[tuple[str, ...]]]:
    """Group words into types by shape and cue word. Return each word's type id and each type's attribute names."""
    joined = b"\n".join(words.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    shapes = split_words(
        pa.array([joined.translate(_SHAPE_OF_BYTE, _CONTINUATION_BYTES)], pa.string())
    )
    cue_ids = (
        pc.index_in(_spellings(words), pa.array(cue_words, words.type))
        .fill_null(len(cue_words))
        .to_numpy()
    )
    type_keys, word_types = np.unique(
        shapes.codes.astype(np.int64) << 32 | cue_ids, return_inverse=True
    )

    cue_attributes = [*(f"word {cue}" for cue in cue_words), "other word"]
    shape_attributes = [
        _shape_attributes(shape) for shape in shapes.vocabulary.to_pylist()
    ]
    return word_types, [
        (cue_attributes[key & 0xFFFFFFFF], *shape_attributes[key >> 32])
        for key in type_keys.tolist()
    ]


def _shape_attributes(shape: str) -> tuple[str, ...]:
    """Return attributes from fine to coarse: ``Xx-9999`` (digit counts), ``Xx-9`` (order), ``-9Xx`` (character set)."""
    stripped = shape.lstrip(_OPENERS).rstrip(_CLOSERS)
    separators = re.findall("(?<=[Xx9])[^Xx9]++(?=[Xx9])", stripped)
    return (
        "shape " + re.sub(r"([Xx])\1+", r"\1", stripped),
        "outline " + re.sub(r"(.)\1+", r"\1", stripped),
        "characters " + "".join(sorted(set(stripped))),
        "joints " + " ".join(sorted(set(separators))),
        f"digits {stripped.count('9').bit_length()}",
        f"has letters {'x' in stripped.lower()}, digits {'9' in stripped}, joints {bool(separators)}",
        "closed" if shape[-1] in _CLOSERS else "open",
    )
