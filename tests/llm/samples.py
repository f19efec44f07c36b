"""Synthetic text and document generators for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.texts import Texts

type Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "shi", "an", "ße", "po")


def generate_text(
    seed: int, word_count: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank, short and long texts, null and negative ids, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "12 + 34 = 46"),
        (9006, generate_text(1, 30_000)),
        (9007, "x" * 3000),
        (
            9008,
            "naïve  café  中文字符 😀 İstanbul\x00 it's <|endoftext|> a\x1fb \u0085 end  \n\n",
        ),
        (None, generate_text(2, 40)),
        (-5, generate_text(3, 40)),
        (9009, generate_text(4, 40)),
        (9009, generate_text(4, 40)),
        (9010, generate_text(5, 40)),
        (9010, generate_text(6, 40)),
    ]


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of three kinds of corruption.

    Line breaks are preserved so that only the corruption distinguishes it from clean text.
    """
    corruptions = (
        lambda match: f"{match[0]} |",
        lambda match: f"{match[0]}***",
        lambda match: f"{match[0].upper()}!!",
    )
    return re.sub(r"\S+", corruptions[seed % 3], generate_text(seed, 60))


def make_labelled_documents(count: int) -> tuple[list[Document], list[tuple[int, int]]]:
    """Return documents and their ``(doc_id, quality)`` labels. Every fourth document is corrupted."""
    labels = [(n, int(n % 4 > 0)) for n in range(count)]
    return [
        (n, generate_text(n, 30 + n % 90) if quality else generate_corrupted_text(n))
        for n, quality in labels
    ], labels


def as_texts(strings: Iterable[str | bytes]) -> Texts:
    return Texts.of(pa.array(list(strings), pa.binary()))


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
