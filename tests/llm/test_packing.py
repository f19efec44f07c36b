"""Test sequence packing against a linear best-fit search, and check that token ids round-trip exactly."""

import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    as_texts,
    as_multiset,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tillhouse.llm.queries import PACKING_VOCABULARY, packed_pieces
from tillhouse.llm.token_ids import Encoder, resolve_vocabulary_path
from tillhouse.sources.tables import create_small_df

EDGE_CASE_FRAGMENTS = [
    *"ab1'é中😀 \n\t\x0b\x1c\x85  .",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY)))


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    return Encoder(resolve_vocabulary_path(request.param)), Tokenizer.from_file(
        str(resolve_vocabulary_path(request.param))
    )


def compute_expected_chunks(documents, tokenizer, capacity):
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, crc32(
                np.array(ids[start:end], "<u4")
            )


def check_sequence_lengths(rows) -> dict[int, int]:
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_packer_selects_best_fit_sequence(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    sequence_lengths = []
    for length in lengths:
        sequence_id, offset = packer.place(length)
        assert offset == max(
            (n for n in sequence_lengths if n + length <= capacity), default=0
        )
        if offset == 0:
            sequence_lengths.append(0)
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length


@given(st.lists(st.tuples(st.integers(1, 33), st.integers(1, 40)), max_size=20))
def test_batch_placement_matches_sequential_placement(length_counts):
    batch_packer = BestFitPacker(33)
    sequential_packer = BestFitPacker(33)
    for length, count in length_counts:
        runs = batch_packer.place_all(length, count)
        placements = [
            (n, run.offset + k * length)
            for run in runs
            for n in run.sequences
            for k in range(run.each)
        ]
        assert placements == [sequential_packer.place(length) for _ in range(count)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=15).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()
        for text in texts
    ]
    assert encoder.encode(as_texts(texts)).to_list() == expected


def test_token_ids_round_trip_across_multiple_pools(corpus, tokenizer):
    documents = [
        *make_edge_case_documents(),
        *((n, generate_text(n, n)) for n in range(60)),
        (61, " a" * 63),
        (62, " a" * 64),
    ]
    pieces = tokenize_and_split(
        corpus(documents), resolve_vocabulary_path(PACKING_VOCABULARY), 64
    )
    packed_df = pack_pieces(pieces, 64, pool_pieces=400)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert as_multiset(row[:5] for row in rows) == as_multiset(
        compute_expected_chunks(documents, tokenizer, 64)
    )
    assert check_sequence_lengths(rows) == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    assert max(map(len, sequences.values())) == 64
    for row in rows:
        assert (
            crc32(
                np.array(sequences[row.sequence_id][row.offset :][: row.length], "<u4")
            )
            == row.ids_crc32
        )


def test_multi_pool_packing_matches_global_best_fit_decreasing(spark):
    lengths = np.random.default_rng(0).integers(1, 65, 600).tolist()
    sequence_lengths = []
    expected_offsets = {}
    for doc_id, length in sorted(enumerate(lengths), key=lambda piece: -piece[1]):
        expected_offsets[doc_id] = max(
            (n for n in sequence_lengths if n + length <= 64), default=0
        )
        if expected_offsets[doc_id]:
            sequence_lengths.remove(expected_offsets[doc_id])
        sequence_lengths.append(expected_offsets[doc_id] + length)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = create_small_df(
        spark, [(n, 0, 0, length, 0) for n, length in enumerate(lengths)], schema
    )
    rows = pack_pieces(pieces, 64, pool_pieces=20).collect()
    assert len(check_sequence_lengths(rows)) == len(sequence_lengths)
    assert {row.doc_id: row.offset for row in rows} == expected_offsets
    assert as_multiset(rows) == as_multiset(pack_pieces(pieces, 64))


def test_empty_corpus(corpus):
    assert (
        pack_pieces(
            tokenize_and_split(
                corpus([]), resolve_vocabulary_path(PACKING_VOCABULARY), 64
            ),
            64,
        ).count()
        == 0
    )


def test_sample_tables_are_packed_tightly(spark, smallest, sample_documents, tokenizer):
    rows = packed_pieces(spark, smallest).collect()
    sequence_lengths = check_sequence_lengths(rows).values()
    assert as_multiset(row[:5] for row in rows) == as_multiset(
        compute_expected_chunks(sample_documents, tokenizer, 2048)
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )
