"""Mergeable HyperLogLog sketches for approximate distinct counts."""

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate values into an HLL sketch, ignoring nulls and empty strings."""
    return f"hll_sketch_agg({value}, {SKETCH_BITS})"


def merge_sketches(sketch: str) -> str:
    return f"hll_union_agg({sketch})"


def estimate_distinct(sketch: str) -> str:
    return f"hll_sketch_estimate({sketch})"
