"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one binary classifier over character n-grams predicts each bit. A text is assigned
the language with the nearest codeword under loss-weighted decoding, which tolerates a few bit errors. See Escalera,
Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (TPAMI 2010).
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from tillhouse.llm.ftrl import FEATURE_BLOCK_BYTES, FtrlLearner, SparseRows
from tillhouse.llm.tasks import Columns, map_texts
from tillhouse.llm.texts import Texts
from tillhouse.sources.files import materialize, scratch_scope
from tillhouse.sources.tables import create_small_df

UNDETERMINED = "und"

NGRAM_WIDTHS = (1, 2, 3, 4)

# Sanity limit: a column with more distinct labels than this cannot be a language column.
MAX_LANGUAGES = 10_000

# Up to this many languages, use the exhaustive code, which has one bit per binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6

_RANDOM_CODE_TRIALS = 20


def build_codebook(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language, using the exhaustive code or the best separated of several random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2**num_languages // 2))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        2.0 * (np.arange(num_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: max(
            (code[:row] @ code[row]).max() for row in range(1, num_languages)
        ),
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def character_ngrams(texts: Texts, hash_bits: int) -> SparseRows:
    """Extract hashed character n-grams after lowercasing, padding and collapsing runs of non-letters to one space."""
    strings = [f" {text.decode().lower()} " for text in texts.to_list()]
    offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_mask()[code_points]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    characters = np.where(is_letter, code_points, ord(" "))[keep_mask]
    return SparseRows.of_ngrams(
        characters,
        offsets_to_segment_ids(offsets)[keep_mask],
        len(texts),
        NGRAM_WIDTHS,
        hash_bits,
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """``code`` and ``trust`` (bit reliability) have shape (languages, bits); ``weights`` has one row per feature."""

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    hash_bits: int

    def margins(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of each bit for each text, and whether the text contains a letter."""
        rows = character_ngrams(texts, self.hash_bits)
        return rows.dot(self.weights).astype(np.float64), np.diff(rows.offsets) > 1

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute the logistic loss against each codeword, weighting each bit by its reliability for that language."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )

    def decode(
        self, margins: np.ndarray, has_letter: np.ndarray, min_score_gap: float
    ) -> Columns:
        # Column 0 represents "undetermined" and is selected only when every language has zero probability.
        probabilities = np.zeros((len(margins), 1 + max(1, len(self.languages))))
        if self.languages:
            distances = self.distances(margins[has_letter])
            likelihoods = np.exp(
                self.code.shape[1] * (distances.min(axis=1, keepdims=True) - distances)
            )
            probabilities[has_letter, 1:] = likelihoods / likelihoods.sum(
                axis=1, keepdims=True
            )
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        labels = np.array([UNDETERMINED, *self.languages], object)
        return {
            "lang_pred": labels[probabilities.argmax(axis=1)],
            "score": best,
            "ambiguous": best - second_best < min_score_gap,
        }


def fit_language_id_model(
    docs: DataFrame,
    *,
    rows_per_language: int = 2500,
    learner: FtrlLearner = FtrlLearner(17),
) -> LanguageIdModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each language is downsampled to about ``rows_per_language`` whole documents, or used in full if it has fewer.
    """
    spark = docs.sparkSession
    labelled = docs.selectExpr("doc_id", "text", "string(lang) AS lang")
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_by_lang = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    codebook = build_codebook(len(counts_by_lang))
    plan_rows = [
        (lang, rows_per_language / count, (codeword > 0).astype(int).tolist())
        for (lang, count), codeword in zip(
            counts_by_lang.items(), codebook, strict=True
        )
    ]
    sampling_plan = broadcast(
        create_small_df(
            spark, plan_rows, "lang string, share double, targets array<int>"
        )
    )
    with scratch_scope(spark):
        sample = materialize(
            labelled.join(sampling_plan, "lang").where(
                "abs(xxhash64(doc_id, text) / pow(2, 63)) <= share"
            )
        )
        weights = learner.fit(
            sample,
            partial(character_ngrams, hash_bits=learner.hash_bits),
            codebook.shape[1],
        )
        model = LanguageIdModel(
            tuple(counts_by_lang),
            codebook,
            np.ones_like(codebook),
            weights,
            learner.hash_bits,
        )
        return replace(model, trust=_estimate_bit_reliability(sample, model))


def _estimate_bit_reliability(sample: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Return the smoothed accuracy of each bit for each language, normalised to sum to 1 per language."""

    def predict(texts: Texts) -> Columns:
        return {"bits": (model.margins(texts)[0] > 0).astype(int).tolist()}

    passthrough_columns = ["lang", "targets"]
    predictions = map_texts(
        sample,
        predict,
        "bits array<int>",
        carried=passthrough_columns,
        block_bytes=FEATURE_BLOCK_BYTES,
    )
    outcomes = predictions.selectExpr(
        "lang",
        "posexplode(zip_with(bits, targets, (a, b) -> a = b)) AS (bit, is_right)",
    )
    accuracies = outcomes.groupBy("lang", "bit").agg(
        expr("(count_if(is_right) + 1) / (count(*) + 2)")
    )
    reliability = np.full(model.code.shape, 0.5)
    lang_to_index = {lang: index for index, lang in enumerate(model.languages)}
    for lang, bit, accuracy in accuracies.collect():
        reliability[lang_to_index[lang], bit] = accuracy
    return reliability / reliability.sum(axis=1, keepdims=True)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, *, min_score_gap: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (confidence, 0 to 1) and ``ambiguous`` for every row.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to the language
    that sorts first. If the text is null or has no letters, or the model has no languages, the result is ``und`` and
    ambiguous, with score 0.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return map_texts(
        docs,
        lambda texts: model.decode(*model.margins(texts), min_score_gap),
        schema,
        block_bytes=FEATURE_BLOCK_BYTES,
    )
