"""Store a block of texts in a contiguous byte array and split it into words."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import offsets_to_segment_ids, segment_sums


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which of the 256 byte values match the regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")

_VISIBLE_ASCII = build_byte_mask(rb"[\x21-\x7E]")

# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_TWO_BYTE_LEAD = build_byte_mask(rb"[\xC3-\xDF]")


@dataclass(frozen=True)
class Texts:
    """An array of byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, self.to_list()), np.uint64, len(self))

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a mask from :func:`build_byte_mask`."""
        return segment_sums(byte_mask[self.data], self.offsets)

    def lower_ascii(self) -> Texts:
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def wrap(self, before: bytes = b"", after: bytes = b"") -> Texts:
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def words(self, byte_classes: np.ndarray = NOT_SPACE) -> Words:
        """Split into maximal runs of one byte class, as looked up in ``byte_classes``. Class 0 marks delimiters."""
        class_ids = byte_classes[self.data]
        in_word = class_ids.astype(bool, copy=False)
        is_start = self._text_starts()
        is_start[1:] |= class_ids[1:] != class_ids[:-1]
        is_start &= in_word
        return self._encode(
            np.flatnonzero(is_start),
            self.data[in_word],
            np.flatnonzero(is_start[in_word]),
        )

    def spaced_words(self) -> Words:
        """Split losslessly wherever ASCII whitespace follows a character known to be visible.

        Each word keeps its leading whitespace, as subword vocabularies expect.
        """
        is_visible = _VISIBLE_ASCII[self.data]
        is_visible[1:] |= _VISIBLE_TWO_BYTE_LEAD[self.data[:-1]]
        is_start = self._text_starts()
        is_start[1:] |= is_visible[:-1] & ~NOT_SPACE[self.data[1:]]
        starts = np.flatnonzero(is_start)
        return self._encode(starts, self.data, starts)

    def _text_starts(self) -> np.ndarray:
        is_start = np.zeros(len(self.data) + 1, bool)
        is_start[self.offsets] = True
        return is_start[:-1]

    def _encode(
        self, starts: np.ndarray, word_data: np.ndarray, word_offsets: np.ndarray
    ) -> Words:
        encoded = (
            Texts(word_data, np.append(word_offsets, len(word_data)))
            .to_arrow()
            .dictionary_encode()
        )
        return Words(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.offsets),
            Texts.of(encoded.dictionary),
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: for text ``i``, ``ids[offsets[i]:offsets[i + 1]]`` index the block-local vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: Texts

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word. Hashes are stable across blocks."""
        return self.vocabulary.hashes()[self.ids]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.ids], self.offsets)
