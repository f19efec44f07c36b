"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    make_labelled_documents,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm.queries import PACKING_VOCABULARY, SEQUENCE_TOKENS, read_corpus_table
from tillhouse.llm.token_ids import resolve_vocabulary_path
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import create_small_df

ORIGINAL = generate_text(601, 300)
PASSAGE = generate_text(602, 60)
QUESTION = generate_text(603, 30)

# Synthetic cases: exact and near duplicates, a repeated passage and a leaked benchmark question.
INJECTED_DOCUMENTS = {
    500: ORIGINAL,
    501: ORIGINAL,
    502: ORIGINAL + " one more",
    503: f"{generate_text(604, 80)} {PASSAGE}",
    504: f"{generate_text(605, 80)}\t{PASSAGE}",
    505: f"{generate_text(606, 80)} {QUESTION}",
}


@pytest.fixture
def write_corpus(spark, corpus, tmp_path):
    def write(documents, labels, benchmark) -> Path:
        rows = [(doc_id, text, len(text or "")) for doc_id, text in documents]
        corpus(rows, "doc_id long, text string, n_chars long").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        create_small_df(spark, benchmark, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return tmp_path

    return write


def test_each_stage_produces_expected_output(spark, write_corpus):
    documents, labels = make_labelled_documents(200)
    corpus_dir = write_corpus(
        [*documents[10:], *INJECTED_DOCUMENTS.items(), *make_edge_case_documents()],
        labels[:150],
        [(1, QUESTION)],
    )
    docs = read_corpus_table(spark, corpus_dir)
    input_dtypes = docs.dtypes
    stage_texts = [dict(docs.select("doc_id", "text").collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))

    raw, filtered, deduplicated, trimmed, decontaminated = stage_texts
    low_quality_ids = {doc_id for doc_id, quality in labels[10:] if not quality}
    assert raw.keys() - filtered.keys() - {9008} == low_quality_ids | {
        9001,
        9002,
        9003,
        9004,
        9005,
        9007,
    }
    assert filtered.keys() - deduplicated.keys() == {501, 502}
    assert (trimmed[503], trimmed[504]) == (
        INJECTED_DOCUMENTS[503],
        generate_text(605, 80) + "\t",
    )
    assert trimmed.keys() - decontaminated.keys() == {505}
    assert docs.where("n_chars != length(text)").count() == 0

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY)))
    assert {piece.doc_id for piece in pieces} == decontaminated.keys()
    assert [
        tokenizer.decode(piece.ids[:-1]) for piece in pieces if piece.doc_id == 504
    ] == [trimmed[504]]


def test_empty_tables(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [], [])).count() == 0


def test_cli_writes_packed_sequences(spark, smallest, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([str(smallest), f"{tmp_path}/sequences"])
    lengths = (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("max(size(ids))", "avg(size(ids))")
        .first()
    )
    assert SEQUENCE_TOKENS == lengths[0] and lengths[1] > 0.98 * SEQUENCE_TOKENS
