"""Train a neural language model on a corpus, and score documents with it and with an add-one unigram baseline.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and an end token appended. Tokens are identified
by their 64-bit hashes. The network predicts *symbols*: each frequent token has its own symbol, and any other token
is represented by its *shape*, a hash of its first two bytes and its last byte. A shape's probability is divided among
its tokens and one unseen token by their add-one counts, so the model is normalised over an open vocabulary.

Token counts stay in a distributed table. Only tokens with a minimum relative frequency are sent to the tasks, which
bounds their number. Rarer tokens are looked up with a join, so tokens that are common in training are never hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.arrays import list_array, lengths_to_offsets, mix64, segment_sums
from tillhouse.llm.log_bilinear import LogBilinear, Parameters
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_text_blocks,
    prepare_text_rows,
)
from tillhouse.llm.texts import Texts, Words
from tillhouse.llm.training import train_and_average
from tillhouse.sources.files import materialize

# This byte never occurs in UTF-8, so no word can collide with the end token.
_END_MARKER = b" \xff"

_BLOCK_BYTES = 4 << 20


class _TokenBlock(NamedTuple):
    """A block's tokens, with the hash and shape of each vocabulary entry."""

    words: Words
    hashes: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shapes: int) -> _TokenBlock:
        words = texts.lower_ascii().wrap(after=_END_MARKER).words()
        data = words.vocabulary.data
        first_offsets = words.vocabulary.offsets[:-1]
        last_offsets = words.vocabulary.offsets[1:] - 1
        shape_keys = data[
            np.column_stack(
                [
                    first_offsets,
                    np.minimum(first_offsets + 1, last_offsets),
                    last_offsets,
                ]
            )
        ] @ 256 ** np.arange(3)
        return cls(
            words,
            words.vocabulary.hashes().view(np.int64),
            (mix64(shape_keys) % shapes).astype(np.int32),
        )


@dataclass(frozen=True)
class Lexicon:
    """Common tokens sorted by hash, with their counts and symbols. ``masses`` holds each symbol's add-one count."""

    shapes: int
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: _TokenBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each vocabulary entry. Tokens not in the lexicon get a count of 0."""
        _, vocab_indices, lexicon_indices = np.intersect1d(
            tokens.hashes, self.hashes, assume_unique=True, return_indices=True
        )
        symbols = tokens.shapes.copy()
        counts = np.zeros(len(tokens.hashes), np.int64)
        symbols[vocab_indices], counts[vocab_indices] = (
            self.symbols[lexicon_indices],
            self.counts[lexicon_indices],
        )
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has one row of ``token``, ``shape`` and ``uses`` per distinct training token."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear
    parameters: Parameters


def fit_language_model(
    docs: DataFrame,
    *,
    network: LogBilinear = LogBilinear(),
    shapes: int = 1024,
    most_common_tokens: int = 1 << 22,
    averaging_rounds: int = 3,
) -> LanguageModel:
    """Count tokens and train the network on every row. Duplicate rows count once per occurrence.

    Training is a single pass split into ``averaging_rounds`` rounds; the tasks' model replicas are averaged after each.
    For empty input, the model assigns the same probability to all symbols.
    """
    counts = materialize(_count_tokens(docs, shapes))
    by_shape = (
        counts.groupBy("shape")
        .agg(*aliased_columns(uses="sum(uses)", tokens="count(*)"))
        .collect()
    )
    total_tokens, distinct_tokens = (
        sum(row[name] for row in by_shape) for name in ("uses", "tokens")
    )
    smoothed_counts = np.ones(network.symbols)
    for shape, num_occurrences, num_distinct in by_shape:
        smoothed_counts[shape] += num_occurrences + num_distinct
    lexicon = _build_lexicon(
        counts.where(col("uses") >= total_tokens / most_common_tokens),
        shapes,
        smoothed_counts,
    )
    unigram_probs = lexicon.masses / lexicon.masses.sum()

    def train_partition(state: np.ndarray, batches: Batches) -> int:
        num_tokens = 0
        for _, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            tokens = _TokenBlock.of(texts, shapes)
            symbols = lexicon.look_up(tokens)[0][tokens.words.ids]
            contexts = network.contexts(symbols, tokens.words.offsets)
            network.train(
                state, contexts, symbols, unigram_probs, seed=xxh3_64_intdigest(symbols)
            )
            num_tokens += len(symbols)
        return num_tokens

    state = network.initial_state(unigram_probs)
    for round_index in range(averaging_rounds):
        state = train_and_average(
            prepare_text_rows(
                docs.where(
                    f"pmod(xxhash64(doc_id), {averaging_rounds}) = {round_index}"
                )
            ),
            state,
            train_partition,
        )
    return LanguageModel(
        counts,
        total_tokens,
        distinct_tokens,
        lexicon,
        network,
        network.unpack(state[0].copy()),
    )


def _count_tokens(docs: DataFrame, shapes: int) -> DataFrame:
    def count_per_block(batches: Batches) -> Iterator[Columns]:
        for _, texts in iter_text_blocks(batches, 2 * _BLOCK_BYTES):
            tokens = _TokenBlock.of(texts, shapes)
            yield {
                "token": tokens.hashes,
                "shape": tokens.shapes,
                "uses": np.bincount(tokens.words.ids),
            }

    partial_counts = map_batches(
        prepare_text_rows(docs), count_per_block, "token long, shape int, uses long"
    )
    return partial_counts.groupBy("token").agg(
        *aliased_columns(shape="min(shape)", uses="sum(uses)")
    )


def _build_lexicon(
    common_tokens: DataFrame, shapes: int, smoothed_counts: np.ndarray
) -> Lexicon:
    """Assign the most frequent tokens their own symbols, numbered after the shapes, and move their counts to them."""
    table = common_tokens.toArrow().sort_by("token")
    hashes, symbols, counts = (
        table[name].to_numpy().copy() for name in ("token", "shape", "uses")
    )
    top_indices = np.argsort(-counts, kind="stable")[: len(smoothed_counts) - shapes]
    smoothed_counts = smoothed_counts - np.bincount(
        symbols[top_indices], counts[top_indices] + 1, len(smoothed_counts)
    )
    symbols[top_indices] = shapes + np.arange(len(top_indices))
    smoothed_counts[symbols[top_indices]] = counts[top_indices] + 1
    return Lexicon(shapes, hashes, counts, symbols, smoothed_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and log10 probabilities for every row.

    ``base_score`` comes from the add-one unigram model and ``score`` from the network. A null or empty text is
    scored as just the end token.
    """
    lexicon = model.lexicon
    network = model.network
    parameters = model.parameters

    def score_texts(texts: Texts) -> Columns:
        tokens = _TokenBlock.of(texts, lexicon.shapes)
        words, (vocab_symbols, counts) = tokens.words, lexicon.look_up(tokens)
        symbols = vocab_symbols[words.ids]
        is_rare = counts == 0
        log_probs = network.log_probabilities(
            parameters, network.contexts(symbols, words.offsets), symbols
        ) / math.log(10)
        return {
            "n_tokens": words.counts,
            "n_common": words.total(~is_rare),
            "common_logs": words.total(np.log10(counts + 1)),
            "symbol_logs": segment_sums(
                log_probs - np.log10(lexicon.masses)[symbols], words.offsets
            ),
            "rare": list_array(
                tokens.hashes[words.ids[is_rare[words.ids]]],
                lengths_to_offsets(words.total(is_rare)),
            ),
        }

    schema = "n_tokens long, n_common long, common_logs double, symbol_logs double, rare array<long>"
    partial_scores = map_texts(docs, score_texts, schema, block_bytes=_BLOCK_BYTES)
    rows = materialize(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    )
    rare_token_counts = rows.selectExpr("row_no", "explode(rare) AS token").join(
        model.counts, "token"
    )
    rare_totals = rare_token_counts.groupBy("row_no").agg(
        *aliased_columns(n_rare="count(*)", rare_logs="sum(log10(uses + 1))")
    )
    log_count_sum = expr("common_logs + coalesce(rare_logs, 0)")
    return rows.join(rare_totals, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_common + coalesce(n_rare, 0)").alias("n_known"),
        (
            log_count_sum
            - rows.n_tokens * math.log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_count_sum + rows.symbol_logs).alias("score"),
    )
