"""Fail a scheduled run when validation halts a file."""

from __future__ import annotations

from pyspark.sql import DataFrame


class BatchHalted(RuntimeError):
    """Raised when validation halts a file. Rejected rows and reports have already been written."""


def raise_on_halt(verdicts_df: DataFrame) -> None:
    """Raise :class:`BatchHalted` if any file verdict has a ``halt_cause``."""
    halted = (
        verdicts_df.where("halt_cause IS NOT NULL")
        .select("batch_ts", "entity", "halt_cause")
        .collect()
    )
    if halted:
        raise BatchHalted(
            "; ".join(
                f"{entity} of {batch}: {cause}"
                for batch, entity, cause in sorted(halted)
            )
        )
