"""Fault injection helpers that crash a job at a chosen write."""

import pytest

from tillhouse.sources.files import SharedPath


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_commit(monkeypatch: pytest.MonkeyPatch, path_fragment: str) -> None:
    """Make every write to a path containing ``path_fragment`` fail just before it is committed."""
    original_publish = SharedPath.publish_as

    def publish_or_crash(temp_path: SharedPath, target: SharedPath) -> None:
        if path_fragment in target.uri:
            raise SimulatedCrash(target.uri)
        original_publish(temp_path, target)

    monkeypatch.setattr(SharedPath, "publish_as", publish_or_crash)
