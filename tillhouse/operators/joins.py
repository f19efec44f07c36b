"""Joins that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tillhouse.functions.sql import any_of, case_when, aliased_columns, is_in, quoted
from tillhouse.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from tillhouse.sources.files import materialize

# Minimum row count for a hot key. A single task can easily handle fewer rows.
HOT_KEY_ROWS = 50_000

# Approximate minimum size of a compressed row. Used to skip skew detection on inputs too small to have a hot key.
_MIN_ROW_BYTES = 8

# Salts are hash-partitioned, so many are needed to balance even a few partitions.
SALTS_PER_SHARE = 32

# Bloom filter size in 64-bit words: selective for tens of millions of keys, and always small enough to broadcast.
SCREEN_WORDS = 1 << 22

# Maximum size of a broadcast row-number bitmap, in 64-bit words. Covers 134 million consecutive rows.
BITMAP_WORDS = 1 << 21

# The bit mask for a key's hash within its Bloom filter word, and the check that all of those bits are set.
_BLOOM_MASK_SQL = f"({' | '.join(f'shiftleft(1L, int(shiftright(_hash, {shift}) & 63))' for shift in (40, 46, 52, 58))})"
_BLOOM_MATCH_SQL = f"~_set & {_BLOOM_MASK_SQL} = 0"


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, key))})"


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its row count, expressed as a multiple of the average partition size.

    There cannot be more hot keys than shuffle partitions, so at most that many 64-bit hashes are collected to the
    driver. Null is treated like any other key.
    """
    if weight is None and estimated_bytes(rows) < HOT_KEY_ROWS * _MIN_ROW_BYTES:
        return {}
    num_partitions = get_shuffle_partitions(rows)
    key_counts = rows.groupBy(*aliased_columns(key_hash=_key_hash(key))).agg(
        *aliased_columns(count=f"sum({weight or 1})")
    )
    # Every count is also emitted under a null hash, so that row holds the grand total and sorts first.
    hashes_sql = f"if(count >= {HOT_KEY_ROWS}, array(NULL, key_hash), array(NULL))"
    exploded = key_counts.selectExpr("count", f"explode({hashes_sql}) AS k")
    top_counts = (
        exploded.groupBy("k")
        .agg(*aliased_columns(rows="sum(count)"))
        .orderBy(desc("rows"), "k")
        .take(num_partitions + 1)
    )
    skew_factors = {
        key_hash: count * num_partitions // top_counts[0].rows
        for key_hash, count in top_counts[1:]
    }
    return {key_hash: factor for key_hash, factor in skew_factors.items() if factor}


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> str | None:
    """Return a SQL predicate that matches every hot key, or None if there are no hot keys."""
    hot_keys = _find_hot_keys(rows, key)
    return is_in(_key_hash(key), hot_keys) if hot_keys else None


def skew_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    typical_rows: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to ``side``, which has few rows per key.

    ``side`` is broadcast if it fits the threshold. Otherwise hot keys are salted with a hash of ``spread_by``, using
    more salts for hotter keys, and only the ``side`` rows for those keys are replicated. ``how`` must be an inner or
    left join. For streaming or already aggregated input, hot keys are detected from ``typical_rows``, with ``weight``
    optionally giving the number of rows that each one represents.
    """
    if fits_broadcast(side):
        return rows.join(broadcast(side), list(on), how)
    hot_keys = _find_hot_keys(
        rows if typical_rows is None else typical_rows, on, weight
    )
    if not hot_keys:
        return rows.join(side, list(on), how)
    salt_tiers = groupby(
        hot_keys, lambda key_hash: SALTS_PER_SHARE << hot_keys[key_hash].bit_length()
    )
    num_salts_sql = case_when(
        [(is_in(_key_hash(on), hashes), num_salts) for num_salts, hashes in salt_tiers],
        1,
    )
    salt_sql = f"pmod(hash({', '.join(map(quoted, spread_by))}), {num_salts_sql})"
    all_salts_sql = f"explode(sequence(0, {num_salts_sql} - 1))"
    salted = rows.select("*", *aliased_columns(_salt=salt_sql))
    replicated = side.select("*", *aliased_columns(_salt=all_salts_sql))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``lookup_keys``, without shuffling ``rows``. May include false positives.

    If there are too many keys to broadcast, a blocked Bloom filter is used instead, stored as one row per word.
    """
    if fits_broadcast(lookup_keys):
        return rows.join(broadcast(lookup_keys), key, "left_semi")
    bloom_filter = _build_bloom_filter(lookup_keys, quoted(key))
    return (
        _with_bloom_position(rows, quoted(key))
        .join(broadcast(bloom_filter), "_word")
        .where(_BLOOM_MATCH_SQL)
        .select(rows.columns)
    )


def _with_bloom_position(rows: DataFrame, key: str) -> DataFrame:
    return rows.select("*", *aliased_columns(_hash=f"xxhash64({key})")).select(
        "*", *aliased_columns(_word=f"pmod(_hash, {SCREEN_WORDS})")
    )


def _build_bloom_filter(lookup_keys: DataFrame, key: str) -> DataFrame:
    return (
        _with_bloom_position(lookup_keys, key)
        .groupBy("_word")
        .agg(*aliased_columns(_set=f"bit_or({_BLOOM_MASK_SQL})"))
    )


def split_by_candidate_keys(
    rows: DataFrame, lookup_keys: DataFrame, key_exprs: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``lookup_keys`` and definite non-matches, without shuffling them.

    Each entry in ``key_exprs`` defines one key of a row: a SQL expression per ``lookup_keys`` column, of the same type.
    """
    bloom_filter = broadcast(
        materialize(
            _build_bloom_filter(
                lookup_keys, ", ".join(map(quoted, lookup_keys.columns))
            )
        )
    )
    flagged = rows
    match_columns = [f"_passes_{n}" for n in range(len(key_exprs))]
    for key, match_column in zip(key_exprs, match_columns, strict=True):
        joined = _with_bloom_position(flagged, ", ".join(key)).join(
            bloom_filter, "_word", "left"
        )
        flagged = joined.select(
            *flagged.columns,
            *aliased_columns(**{match_column: f"({_BLOOM_MATCH_SQL}) IS TRUE"}),
        )
    is_candidate = any_of(match_columns)
    return flagged.where(is_candidate).select(rows.columns), flagged.where(
        f"NOT {is_candidate}"
    ).select(rows.columns)


def bitmap_anti_join(
    rows: DataFrame, excluded: DataFrame, group_column: str, number: str
) -> DataFrame | None:
    """Remove the ``excluded`` subset from ``rows``, matching on group and row number, without shuffling ``rows``.

    The excluded row numbers are broadcast as a bitmap. Return None if the bitmap is too large, or if the row
    numbers do not uniquely identify the excluded rows.
    """
    word_columns = aliased_columns(_word=f"shiftright({number}, 6)")
    bit_mask = f"shiftleft(1L, int({number} & 63))"
    bitmap = materialize(
        excluded.groupBy(group_column, *word_columns).agg(
            *aliased_columns(_set=f"bit_or({bit_mask})", _rows="count(*)")
        )
    )
    aggregates = (
        "count(*)",
        "coalesce(sum(_rows), 0)",
        f"count_if({group_column} IS NULL OR _word IS NULL)",
    )
    [(word_count, excluded_count, null_key_count)] = bitmap.selectExpr(
        *aggregates
    ).collect()
    if null_key_count or word_count > BITMAP_WORDS:
        return None
    joined = rows.select("*", *word_columns).join(
        broadcast(bitmap), [group_column, "_word"], "left"
    )
    is_excluded = f"(_set & {bit_mask} != 0) IS TRUE"
    return (
        joined.where(f"NOT {is_excluded}").select(rows.columns)
        if joined.where(is_excluded).count() == excluded_count
        else None
    )


def look_up(
    rows: DataFrame,
    row_key: Sequence[str],
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Left-join wide rows to several lookup tables, given as ``(lookup, on)`` pairs with one row per join key.

    Lookups too large to broadcast are joined to the key columns only, and the matches are joined back on the
    unique ``row_key``. This shuffles the wide rows at most once, and without skew.
    """
    result = rows
    for lookup, on in lookups:
        if fits_broadcast(lookup):
            result = result.join(broadcast(lookup), list(on), "left")
            continue
        probe_columns = [column for column in on if column not in row_key]
        matches = skew_join(
            rows.select(*row_key, *probe_columns), lookup, on, spread_by=row_key
        )
        result = result.join(matches.drop(*probe_columns), list(row_key), "left")
    return result
