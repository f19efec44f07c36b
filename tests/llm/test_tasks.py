"""Test that a task prefetches input only while its output is stalled."""

import time

import pytest

from tillhouse.llm import tasks
from tillhouse.llm.tasks import keep_reading


def test_does_not_prefetch_while_results_are_consumed():
    inputs = iter(range(5))
    results = keep_reading(iter, inputs)
    assert [next(results), next(results), next(inputs)] == [0, 1, 2]
    results.close()


def test_stall_drains_input_without_losing_items_or_errors(monkeypatch):
    def generate_failing_input():
        yield 0
        raise OSError("connection lost")

    monkeypatch.setattr(tasks, "_STALLED_SECONDS", 0.001)
    inputs = iter(range(5))
    results = keep_reading(iter, inputs)
    failing_results = keep_reading(iter, generate_failing_input())
    assert next(results) == next(failing_results) == 0
    time.sleep(0.5)
    assert (list(inputs), list(results)) == ([], [1, 2, 3, 4])
    with pytest.raises(OSError, match="connection lost"):
        next(failing_results)
