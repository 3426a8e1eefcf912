"""Tests for sequence packing, validated by an exact round trip to the reference tokenizer's token IDs."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm.hilbert import hilbert_keys
from tableferry.llm.packing import (
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from tableferry.llm.queries import TOKENIZER, packed_pieces, read_corpus_table
from tableferry.llm.tokenizing import BlockTokenizer
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_documents_df_with_ids,
)
from tests.support import get_sample_path

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0'sΣİ1.",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
    "\U0001f4e6",
    "word",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    return BlockTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_block_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    block_tokenizer, reference_tokenizer = tokenizers
    ids, counts = block_tokenizer.tokenize(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_without_gaps(spark):
    rows = make_edge_case_rows("the end")
    packed_df = pack_documents(
        create_documents_df_with_ids(spark, rows),
        resolve_tokenizer_path(TOKENIZER),
        2,
        sequence_length=1000,
    )
    token_stream, restored_docs = [], []
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        restored_docs += [[]] if piece.start == 0 else []
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 1000)
        assert (piece.start, piece.length) == (
            len(restored_docs[-1]),
            len(ids),
        ) and piece.offset + len(ids) <= 1000
        token_stream += ids
        restored_docs[-1] += ids
    assert Counter(map(tuple, restored_docs)) == Counter(
        map(tuple, encode_texts([text for _, text in rows]))
    )

    sequences = (
        assemble_sequences(packed_df, pad_id=258, sequence_length=1000)
        .orderBy("sequence_id")
        .collect()
    )
    padded_ids = np.frombuffer(
        b"".join(sequence.token_ids for sequence in sequences), "<u4"
    )
    assert padded_ids.tolist() == token_stream + [258] * (-len(token_stream) % 1000)


def test_packing_clusters_documents_by_topic(spark):
    topics = ["ba ko mi tel", "zu pex qui vor", "ing the ost and"]
    docs_df = create_documents_df(
        spark, [generate_text(i, 150, topics[i % 3]) for i in range(90)]
    )
    pieces_df = (
        pack_documents(docs_df, resolve_tokenizer_path(TOKENIZER), 2)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert (
        sum(
            prev.doc_id % 3 != curr.doc_id % 3
            for prev, curr in pairwise(pieces_df.collect())
        )
        < 15
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER), 2
        ),
        0,
    ).isEmpty()


def test_query_returns_checksum_for_each_piece(spark):
    data_dir = get_sample_path("sf0.001")
    texts = dict(read_corpus_table(spark, data_dir).select("doc_id", "text").collect())
    token_ids_by_doc = dict(zip(texts, encode_texts(list(texts.values())), strict=True))
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
