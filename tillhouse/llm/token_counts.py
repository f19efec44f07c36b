"""Count tokens with a unigram vocabulary, sharing the Viterbi forward pass between words with a common prefix.

A unigram tokenizer picks the most probable segmentation of each pre-token into pieces (Kudo, "Subword Regularization",
ACL 2018). The best segmentation of a prefix does not depend on what follows it, so a block's distinct pre-tokens are
inserted into a trie. Each node's forward score is computed once, and a pre-token's terminal node holds its token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import Columns, map_texts
from tillhouse.llm.texts import Texts
from tillhouse.sources.files import Location

# A *cost* is a packed integer: the high 32 bits hold the negative log-probability in these units, and the low 32 bits
# hold the piece count. This keeps sums exact and breaks ties in favour of the segmentation with fewer pieces.
_UNITS_PER_NAT = 4096
_FIXED_POINT_UNIT = 1 << 32

# Penalty in nats for an out-of-vocabulary byte, relative to the rarest piece.
_FALLBACK_PENALTY = 10

# Longer pre-tokens are scored individually: they are too rare to share prefixes and would make the trie deep.
_MAX_TRIE_DEPTH = 128

# The symbol SentencePiece uses for a space.
_SPACE_MARK = "▁"


class _TrieLevel(NamedTuple):
    """The nodes at one trie depth, plus the strings that end at this depth and their terminal nodes."""

    parents: np.ndarray
    last_bytes: np.ndarray
    ending: np.ndarray
    terminals: np.ndarray


def build_trie_levels(strings: Texts, indices: np.ndarray) -> Iterator[_TrieLevel]:
    """Build a byte trie of the non-empty strings at ``indices``, level by level. Node ids are local to each level."""
    nodes = np.zeros(len(indices), np.int64)
    for depth in count():
        if not len(indices):
            return
        edges, nodes = np.unique(
            nodes << 8 | strings.data[strings.offsets[indices] + depth],
            return_inverse=True,
        )
        is_terminal = strings.lengths[indices] == depth + 1
        yield _TrieLevel(
            edges >> 8, edges & 255, indices[is_terminal], nodes[is_terminal]
        )
        indices = indices[~is_terminal]
        nodes = nodes[~is_terminal]


class UnigramVocabulary:
    """Subword pieces and their log-probabilities, with byte fallback so that any text can be segmented."""

    def __init__(self, log_probabilities: Mapping[bytes, float]) -> None:
        fallback_score = min(log_probabilities.values(), default=0) - _FALLBACK_PENALTY
        pieces = {
            **{bytes([byte]): fallback_score for byte in range(256)},
            **log_probabilities,
        }
        self.costs = {
            piece: round(-score * _UNITS_PER_NAT) * _FIXED_POINT_UNIT + 1
            for piece, score in pieces.items()
        }

        # Build an automaton with one state per piece prefix. With this ordering, the transitions are sorted and
        # transition n leads to state n + 1.
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        self._states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = np.array(
            [self._states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._state_costs = np.array([self.costs.get(prefix, 0) for prefix in prefixes])

    @classmethod
    def from_sentencepiece(cls, model_file: Location) -> UnigramVocabulary:
        """Load a SentencePiece model. Rank-based scores, as in BPE models, become probabilities via Zipf's law."""
        model = SentencePieceProcessor(model_file=str(model_file))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = (model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in ids)
        return cls(dict(zip(pieces, scores.tolist(), strict=True)))

    def divide(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece count and log-probability of each pre-token's best segmentation."""
        scaled_nll, piece_counts = np.zeros((2, len(pre_tokens)), np.int64)
        is_long = pre_tokens.lengths > _MAX_TRIE_DEPTH
        for level, forward_costs in self._forward_costs(
            build_trie_levels(pre_tokens, np.flatnonzero(~is_long))
        ):
            scaled_nll[level.ending], piece_counts[level.ending] = np.divmod(
                forward_costs[level.terminals], _FIXED_POINT_UNIT
            )
        for i in np.flatnonzero(is_long):
            scaled_nll[i], piece_counts[i] = divmod(
                self._cost_alone(pre_tokens.to_arrow()[i].as_py()), _FIXED_POINT_UNIT
            )
        return piece_counts, -scaled_nll / _UNITS_PER_NAT

    def _forward_costs(
        self, levels: Iterator[_TrieLevel]
    ) -> Iterator[tuple[_TrieLevel, np.ndarray]]:
        """Yield each trie level with the minimum cost of each node's prefix.

        Each node passes its partial matches to its children: for every suffix of its prefix that can start a piece,
        the automaton state and the forward cost of the bytes before that suffix.
        """
        match_offsets = np.array([0, 1])
        states = np.zeros(1, np.int64)
        prefix_costs = np.zeros(1, np.int64)
        for level in levels:
            match_counts = np.diff(match_offsets)[level.parents]
            parent_matches = concat_ranges(match_offsets[level.parents], match_counts)
            nodes = np.repeat(np.arange(len(match_counts)), match_counts)
            transitions = states[parent_matches] << 8 | level.last_bytes[nodes]
            next_states = np.searchsorted(self._steps, transitions, side="right")
            is_valid = self._steps[next_states - 1] == transitions
            nodes = nodes[is_valid]
            states = next_states[is_valid]
            prefix_costs = prefix_costs[parent_matches[is_valid]]

            costs = self._state_costs[states]
            is_piece = costs != 0
            forward_costs = np.full(len(match_counts), np.iinfo(np.int64).max)
            np.minimum.at(
                forward_costs, nodes[is_piece], (prefix_costs + costs)[is_piece]
            )
            yield level, forward_costs

            offsets = lengths_to_offsets(np.bincount(nodes))
            states = np.insert(states, offsets[1:], 0)
            prefix_costs = np.insert(prefix_costs, offsets[1:], forward_costs)
            match_offsets = offsets + np.arange(len(offsets))

    def _cost_alone(self, pre_token: bytes) -> int:
        forward_costs = {0: 0}
        for start in range(len(pre_token)):
            prefix_cost = forward_costs.pop(start)
            for end in range(start + 1, len(pre_token) + 1):
                if (piece := pre_token[start:end]) not in self._states:
                    break
                if piece in self.costs:
                    cost = prefix_cost + self.costs[piece]
                    forward_costs[end] = min(cost, forward_costs.get(end, cost))
        return forward_costs[len(pre_token)]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_pre_tokens``, ``n_tokens`` and segmentation ``log_probability`` per row.

    Each text is prefixed with a space, as in SentencePiece, and a pre-token is a word with its leading whitespace.
    Null and empty texts have no tokens.
    """

    def compute_token_stats(texts: Texts) -> Columns:
        words = texts.wrap(before=b" ").spaced_words()
        piece_counts, log_probabilities = vocabulary.divide(words.vocabulary)
        stats = {
            "n_bytes": texts.lengths,
            "n_pre_tokens": words.counts,
            "n_tokens": words.total(piece_counts),
            "log_probability": words.total(log_probabilities),
        }
        return {
            name: np.where(texts.lengths > 0, values, 0)
            for name, values in stats.items()
        }

    schema = "n_bytes long, n_pre_tokens long, n_tokens long, log_probability double"
    return map_texts(docs, compute_token_stats, schema, block_bytes=8 << 20)
