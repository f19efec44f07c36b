"""Test language identification: error-correcting output codes, decoding and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import as_multiset, make_edge_case_documents, generate_text
from tillhouse.llm.language_id import (
    LanguageIdModel,
    build_codebook,
    fit_language_id_model,
    identify_languages,
)
from tillhouse.llm.queries import read_corpus_table, document_languages

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("szy", "prz", "czę", "wy"),
    "cc": ("да", "нет", "ло", "ви"),
}

SCHEMA = "doc_id long, text string, lang string"


def make_uniform_model(language_count: int) -> LanguageIdModel:
    codebook = build_codebook(language_count)
    return LanguageIdModel(
        tuple(map(str, range(language_count))),
        codebook,
        np.ones_like(codebook) / codebook.shape[1],
        np.zeros(0),
        0,
    )


@pytest.mark.parametrize(
    ("languages", "least"), [(2, 1), (4, 4), (6, 16), (7, 10), (50, 15)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least):
    codebook = build_codebook(languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= least
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors():
    model = make_uniform_model(4)
    margins = 3 * model.code[2] * (1 - 2 * np.eye(7))
    assert set(model.decode(margins, np.ones(7, bool), 0.9)["lang_pred"]) == {"2"}


def test_ties_are_flagged_ambiguous_and_broken_by_decoding_weights():
    model = make_uniform_model(4)
    tied_margins = 2 * (model.code[1:2] + model.code[3:4])
    has_letter = np.ones(1, bool)
    prediction = model.decode(tied_margins, has_letter, 0.9)
    assert (prediction["lang_pred"][0], prediction["ambiguous"][0]) == ("1", True)
    model.trust[3] = np.abs(tied_margins[0]) / np.abs(tied_margins[0]).sum()
    assert model.decode(tied_margins, has_letter, 0.9)["lang_pred"][0] == "3"


def test_classifies_unseen_and_edge_case_texts(corpus):
    train_rows = [
        (n, generate_text(n, 30, syllables), lang)
        for n in range(20)
        for lang, syllables in LANGUAGES.items()
    ]
    edge_case_rows = [
        (100, None, "dd"),
        (101, "123", "dd"),
        (102, "kalo", None),
        (None, "kalo mine", "aa"),
    ]
    model = fit_language_id_model(corpus(train_rows + edge_case_rows, SCHEMA))
    assert model.languages == tuple(LANGUAGES)

    mixed_language_text = (
        generate_text(0, 300, LANGUAGES["aa"])
        + " "
        + generate_text(0, 30_000, LANGUAGES["cc"])
    )
    test_rows = [
        (1, generate_text(77, 5, LANGUAGES["bb"]).upper()),
        (2, mixed_language_text),
        *make_edge_case_documents(),
    ]
    rows = identify_languages(corpus(test_rows), model).collect()
    predictions = {row.doc_id: row for row in rows}
    assert len(rows) == len(test_rows) and all(0 <= row.score <= 1 for row in rows)
    assert (
        predictions[1].lang_pred,
        predictions[2].lang_pred,
        predictions[2].ambiguous,
    ) == ("bb", "cc", False)
    assert {row.doc_id for row in rows if row[1:] == ("und", 0, True)} == {
        9001,
        9002,
        9003,
        9005,
    }


@pytest.mark.parametrize(
    ("taught", "answer"),
    [([], ("und", 0, True)), ([(1, "kalo", "aa")], ("aa", 1, False))],
)
def test_fewer_than_two_training_languages(corpus, taught, answer):
    model = fit_language_id_model(corpus(taught, SCHEMA))
    assert as_multiset(identify_languages(corpus([(1, "text")]), model)) == as_multiset(
        [(1, *answer)]
    )
    assert identify_languages(corpus([]), model).count() == 0


def test_held_out_accuracy(spark, smallest):
    held_out_df = (
        document_languages(spark, smallest)
        .where("held_out")
        .join(read_corpus_table(spark, smallest), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
