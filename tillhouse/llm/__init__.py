"""Operators that turn raw documents into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only their documented
columns, so other columns can have any name. Texts are never truncated, and null text is treated as empty.
Unless documented otherwise, every input row produces its own result, including duplicates and rows with a null
``doc_id``, and an empty corpus produces an empty result.
"""
