"""Shared test utilities: synthetic tables, a row-by-row reference implementation, and comparison helpers."""
