"""Convert texts to token ids with a pretrained ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import os
from functools import cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.texts import Texts
from tillhouse.sources.files import Location

TOKEN_ID = np.dtype("<u4")

# A task stops caching new words at this size; by then the frequent words are already cached.
_WORD_CACHE_SIZE = 400_000

_WORDS_PER_CALL = 2000


def resolve_vocabulary_path(name: str, directory: Location | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


@cache
def _load(definition: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer and each token's byte length. Lengths are None unless words can be encoded independently."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_whitespace_tokens = any(
        t.lstrip or t.rstrip or t.content.split() != [t.content]
        for t in added_tokens.values()
    )
    if (
        not is_plain_byte_level
        or has_whitespace_tokens
        or tokenizer.normalizer is not None
    ):
        return tokenizer, None
    ids = range(tokenizer.get_vocab_size())
    tokens = (
        (
            added_tokens[i].content.encode()
            if i in added_tokens
            else tokenizer.id_to_token(i)
        )
        for i in ids
    )
    return tokenizer, np.fromiter(map(len, tokens), np.int64)


class Encoder:
    """Encodes texts as packed token ids. The tokenizer file is read on the driver and serialized with the tasks."""

    def __init__(self, tokenizer_file: Location) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> Texts:
        """Return each text's ids as :data:`TOKEN_ID`, identical to encoding the full text without special tokens."""
        tokenizer, token_lengths = _load(self._definition)
        if token_lengths is None:
            encodings = (
                tokenizer.encode(text.decode(), add_special_tokens=False)
                for text in texts.to_list()
            )
            return Texts.of(
                pa.array(
                    [
                        np.array(encoding.ids, TOKEN_ID).tobytes()
                        for encoding in encodings
                    ],
                    pa.large_binary(),
                )
            )

        words = texts.spaced_words()
        distinct_words = words.vocabulary.to_list()
        encoded = list(map(self._known.get, distinct_words))
        for uncached_indices in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
        ):
            uncached_words = [distinct_words[i] for i in uncached_indices]
            results = _encode_words(tokenizer, token_lengths, uncached_words)
            for i, ids in zip(uncached_indices, results, strict=True):
                encoded[i] = ids
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(zip(uncached_words, results, strict=True))
        ids_by_word = Texts.of(pa.array(encoded, pa.large_binary()).take(words.ids))
        return Texts(ids_by_word.data, ids_by_word.offsets[words.offsets])


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: list[bytes]
) -> list[bytes]:
    """Encode a batch of words in one call, then split the ids by word using the tokens' byte lengths."""
    strings = [word.decode() for word in words]
    [encoding] = tokenizer.encode_batch_fast(
        [strings], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, TOKEN_ID)
    word_boundaries = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]),
        lengths_to_offsets(np.fromiter(map(len, words), np.int64)),
    )
    packed = ids.tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((word_boundaries * TOKEN_ID.itemsize).tolist())
    ]
