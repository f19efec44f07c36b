"""Quality filtering: two heuristic checks on document statistics, followed by boosted trees over all statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    coverage_mask,
    ngram_hashes,
    reduce_segments,
    run_offsets,
    mix64,
    segment_sums,
)
from tillhouse.llm.boosting import BoostedTrees, BoostingTrainer
from tillhouse.llm.tasks import Columns, filter_texts, map_texts
from tillhouse.llm.texts import NOT_SPACE, Texts, Words, build_byte_mask
from tillhouse.llm.training import sample_labelled_documents

REPEAT_WINDOW_WORDS = 5

# Character classes counted within words. Each code point is counted by its leading byte.
_CHARACTER_CLASSES = {
    "word_chars": build_byte_mask(rb"[^\x80-\xBF]"),
    "n_symbols": build_byte_mask(rb"[#*$%&|<>]"),
    "n_capitals": build_byte_mask(rb"[A-Z]"),
    "n_digits": build_byte_mask(rb"[0-9]"),
    "n_exclamations": build_byte_mask(rb"[!?]"),
    "n_stops": build_byte_mask(rb"[.,;:]"),
}
_LETTERS = build_byte_mask(rb"[A-Za-z\x80-\xFF]")
_NOT_NEWLINE = build_byte_mask(rb"[^\n]")

# Model features as (numerator, denominator, monotonic constraint). The constraint on the score is
# increasing (1), decreasing (-1) or none (0).
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbol_rate": ("n_symbols", "n_words", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", 0),
    "exclamation_rate": ("n_exclamations", "n_words", -1),
    "stop_rate": ("n_stops", "n_words", 0),
    "lettered_share": ("n_lettered_words", "n_words", 1),
    "distinct_share": ("n_distinct_words", "n_words", 0),
    "top_word_share": ("n_top_word", "n_words", -1),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
}

_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, score double"""


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    lines = texts.words(_NOT_NEWLINE)
    distinct_words, term_freqs = _count_term_frequencies(words)
    has_word = lines.vocabulary.count(NOT_SPACE) > 0
    return {
        "n_words": words.counts,
        **{
            name: words.total(words.vocabulary.count(byte_mask))
            for name, byte_mask in _CHARACTER_CLASSES.items()
        },
        "n_lettered_words": words.total(words.vocabulary.count(_LETTERS) > 0),
        "n_distinct_words": distinct_words.counts,
        "n_top_word": reduce_segments(np.maximum, term_freqs, distinct_words.offsets),
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word)
        - _count_term_frequencies(lines)[0].total(has_word),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_term_frequencies(words: Words) -> tuple[Words, np.ndarray]:
    """Return each text's distinct words and their frequencies within that text."""
    keys, term_freqs = np.unique(words.owners << 32 | words.ids, return_counts=True)
    offsets = np.searchsorted(keys >> 32, np.arange(len(words.offsets)))
    return Words(keys.astype(np.int32), offsets, words.vocabulary), term_freqs


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = ngram_hashes(
        mix64(words.owners << 32 | words.ids), words.owners, REPEAT_WINDOW_WORDS
    )
    order = np.argsort(hashes)
    ngram_counts = np.diff(run_offsets(hashes[order]))
    dup_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    return segment_sums(
        coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW_WORDS, len(words.ids)),
        words.offsets,
    )


def _compute_features(statistics: Columns) -> dict[str, np.ndarray]:
    return {
        name: statistics[numerator]
        / (np.maximum(statistics[denominator], 1) if denominator else 1)
        for name, (numerator, denominator, _) in FEATURES.items()
    }


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    trainer: BoostingTrainer = BoostingTrainer(),
) -> BoostedTrees:
    """Fit trees to ``labels.quality`` on at most ``sample_rows`` documents; their text stays on the executors."""
    sample_df = sample_labelled_documents(docs, labels, sample_rows)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = map_texts(
        sample_df,
        lambda texts: _compute_features(compute_text_statistics(texts)),
        schema,
        carried=["doc_id", "quality"],
    )
    table = (
        features_df.distinct()
        .orderBy(*features_df.columns)
        .limit(sample_rows)
        .toArrow()
    )
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return trainer.fit(
        features,
        table["quality"].to_numpy(),
        [constraint for *_, constraint in FEATURES.values()],
    )


@dataclass(frozen=True)
class QualityRules:
    trees: BoostedTrees
    fewest_words: int = 10
    most_repeat_percent: int = 20
    least_score: float = 0.5

    def judge(self, texts: Texts) -> Columns:
        statistics = compute_text_statistics(texts)
        word_counts = statistics["n_words"]
        repeat_counts = statistics["n_repeat_words"]
        failed = (word_counts < self.fewest_words) | (
            100 * repeat_counts > self.most_repeat_percent * word_counts
        )
        score = self.trees.probabilities(
            np.column_stack(list(_compute_features(statistics).values()))
        )
        return {
            **statistics,
            "base_failed": failed,
            "kept": ~failed & (score >= self.least_score),
            "score": score,
        }


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's main statistics, whether it fails a heuristic check, whether it is ``kept``, and its score.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by 5-grams that repeat within the text. Null and empty texts have no words,
    so they fail. Trees trained on no labels score 0.5, in which case only the heuristic checks apply.
    """
    return map_texts(docs, rules.judge, _VERDICT_SCHEMA)


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, preserving all columns."""
    return filter_texts(docs, lambda texts: rules.judge(texts)["kept"])
