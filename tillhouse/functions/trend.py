"""Least-squares linear regression over integer values observed at time steps 1 to n.

With these steps, two exact sums determine the fit. Unlike ``regr_slope``, they are independent of row order,
and steps with a value of 0 can be omitted.
"""

from __future__ import annotations


def trend_aggregates(name: str, value: str, step: str) -> dict[str, str]:
    """Return the aggregates needed to fit a trend line, with aliases prefixed by ``name``."""
    decimal = f"cast({value} AS decimal(20,0))"
    return {
        f"{name}_sum": f"coalesce(sum({decimal}), 0)",
        f"{name}_moment": f"coalesce(sum({step} * {decimal}), 0)",
    }


def trend_fraction(name: str, n: str, horizon: str) -> tuple[str, str]:
    """Return the forecast at step ``n + horizon`` as an integer numerator and denominator. Requires n >= 2."""
    scaled_slope = f"(2 * {name}_moment - ({n} + 1) * {name}_sum)"
    return (
        f"({name}_sum * ({n} * {n} - 1) + 3 * {scaled_slope} * ({n} + 2 * {horizon} - 1))",
        f"({n} * ({n} * {n} - 1))",
    )


def trend_value(name: str, n: str, horizon: str) -> str:
    """Return the forecast at step ``n + horizon``. It is constant with one observation and 0 with none."""
    numerator, denominator = trend_fraction(name, n, horizon)
    return f"if({n} < 2, double({name}_sum), try_divide(double({numerator}), {denominator}))"
