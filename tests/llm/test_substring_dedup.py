"""Test column-wise BWT construction against a naive suffix sort, and deduplication against a full window index."""

import re
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    as_texts,
    as_multiset,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm import collection_bwt, fragments, substring_dedup
from tillhouse.llm.collection_bwt import NO_SYMBOL, sort_suffixes
from tillhouse.llm.fragments import Fragments
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.shared_files import work_folder
from tillhouse.llm.substring_dedup import remove_repeated_spans, drop_repeated_passages

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

FOOTER = generate_text(70, 25)

DOCUMENTS = [
    *[
        (1, LETTERS),
        (2, f"({LETTERS[:49]})"),
        (3, f"<{LETTERS[:50]}>{LETTERS[1:]}"),
        (4, LETTERS + LETTERS),
    ],
    *[
        (5, LETTERS[::-1] * 2),
        (6, "é" + "0123456789" * 6 + "é"),
        (7, "©" + "0123456789" * 6 + "è"),
    ],
    *[
        (8, "x" * 60),
        (9, generate_text(2, 40)),
        (10, generate_text(3, 40)),
        (11, generate_text(5, 40)),
        (9999, generate_text(1, 30_000)[::-1]),
    ],
    *(
        (n, f"{generate_text(n, 10)} {FOOTER} {generate_text(n + 500, n % 3)}")
        for n in range(100, 160)
    ),
    *[(9998, generate_text(1, 20_000)), *make_edge_case_documents()],
]


def compute_expected_dedup(documents, window: int = 50):
    """Yield the expected ID, byte length, retained bytes and removed spans for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        document for document in encoded if document[0] is not None
    ):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), retained_bytes, tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        )


def collect_dedup_rows(df):
    return [
        (row.doc_id, row.n_bytes, bytes(row.kept), tuple(map(tuple, row.spans)))
        for row in df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=12), min_size=1, max_size=8),
    st.integers(0, 3),
    st.sampled_from([3, 1000]),
)
@example(["a" * 300, "a" * 280, "ba" * 140], 2, 100)
@example(["a" * 254, "a" * 254], 0, 100)
def test_bwt_and_lcp_match_naive_suffix_sort(
    tmp_path_factory, strings, min_length, page_entries
):
    strings = [string.encode() for string in [*strings, "abc"]]
    texts = as_texts(strings)
    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    expected = [
        (
            texts.offsets[n] + start,
            strings[n][start - 1] if start else NO_SYMBOL,
            len(commonprefix([prev[0], suffix])),
        )
        for prev, (suffix, n, start) in zip([(b"",), *suffixes], suffixes, strict=False)
        if len(suffix) >= min_length
    ]
    parent_dir = tmp_path_factory.mktemp("columns")
    with pytest.MonkeyPatch.context() as patch, work_folder(
        f"file:{parent_dir}"
    ) as work_dir:
        patch.setattr(collection_bwt, "PAGE_ENTRIES", page_entries)
        assert (
            list(zip(*sort_suffixes(texts, work_dir, min_length), strict=True))
            == expected
        )
    assert not any(parent_dir.iterdir())


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(8, 21),
    st.sampled_from([7, 1000]),
)
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    strings, window, chunk_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fragments, "_STRETCH", chunk_size)
        text_fragments = Fragments.of(as_texts(strings), window)
    positions, anchor_by_window = [], {}
    for text_index, first_start, window_count, anchor in zip(
        *text_fragments, strict=True
    ):
        for start in range(first_start, first_start + window_count):
            positions.append((text_index, start))
            assert (
                anchor_by_window.setdefault(
                    strings[text_index][start : start + window], anchor
                )
                == anchor
            )
    assert positions == [
        (n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) - window + 1)
    ]


def test_dedup_handles_boundaries_overlaps_and_edge_case_rows(corpus):
    expected = list(compute_expected_dedup(DOCUMENTS))
    assert [spans for *_, spans in expected[:5]] == [
        (),
        (),
        ((1, 51), (52, 103)),
        ((0, 104),),
        (),
    ]
    assert as_multiset(
        collect_dedup_rows(remove_repeated_spans(corpus(DOCUMENTS)))
    ) == as_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [21, 50])
def test_dedup_is_unaffected_by_bucket_count_and_anchor_skew(corpus, window):
    sizes = substring_dedup.PartitionSizes(
        text_per_bucket=20_000, fragments_per_collection=300, crowded_documents=3
    )
    assert as_multiset(
        collect_dedup_rows(remove_repeated_spans(corpus(DOCUMENTS), window, sizes))
    ) == as_multiset(compute_expected_dedup(DOCUMENTS, window))


def test_dedup_preserves_columns_and_utf8_boundaries(corpus):
    documents = [*DOCUMENTS, (12, f"a©{'0123456789' * 6}èz")]
    docs_df = corpus(documents)
    deduped_df = drop_repeated_passages(docs_df)
    text_by_id = dict(deduped_df.select("doc_id", "text").collect())
    assert deduped_df.columns == docs_df.columns
    assert set(as_multiset(deduped_df.drop("doc_id", "text"))) == set(
        as_multiset(docs_df.drop("doc_id", "text"))
    )
    assert [text_by_id[doc_id] for doc_id in (1, 3, 12, 9001, 9002)] == [
        LETTERS,
        "<>",
        "az",
        None,
        "",
    ]
    assert text_by_id.keys().isdisjoint([4, 7])


def test_empty_corpus_returns_no_rows(corpus):
    assert drop_repeated_passages(corpus([])).count() == 0


def test_repeated_passages_matches_reference_on_sample_data(
    spark, smallest, sample_documents
):
    expected = compute_expected_dedup(sample_documents)
    digests = [
        (n, size, size - len(data), len(spans), sha256(data).hexdigest())
        for n, size, data, spans in expected
    ]
    assert as_multiset(repeated_passages(spark, smallest)) == as_multiset(digests)
