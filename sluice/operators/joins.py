"""Join operators over a large fact table and small lookup lists.

Lookup tables (number index, fraud list, whitelist, rules) have a fixed size that does not
grow with the fact table, so they are broadcast and every fact row is matched map-side
with no shuffle of the fact table. Broadcasting is guarded: :func:`small_side` counts the
lookup once and falls back to a shuffled join when it exceeds ``max_broadcast_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is a cheap scan of a lookup table. When the table is larger, it is returned
    unmarked and Spark plans a sort-merge or shuffled hash join (AQE may still choose to
    broadcast at run time from measured sizes).
    """
    if max_rows is None:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(df: DataFrame, dim: DataFrame, key: Column, dim_key: str, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to every ``dim`` row whose ``dim_key`` equals the computed ``key``.

    Repeated dimension rows multiply the fact row; nothing is deduplicated.
    """
    d = small_side(dim, max_broadcast_rows)
    return df.join(d, key == d[dim_key], how)


def keep_listed(df: DataFrame, listed: DataFrame, key: Column, list_col: str,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some ``listed`` value (semi join; repeats add nothing)."""
    values = small_side(listed.select(F.col(list_col).alias("_listed")).distinct(), max_broadcast_rows)
    return df.join(values, key == F.col("_listed"), "left_semi")


def drop_listed(df: DataFrame, listed: DataFrame, keys: list, list_col: str,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` none of whose ``keys`` equals a ``listed`` value (one anti join per key).

    A NULL key matches nothing, so such rows stay.
    """
    values = small_side(listed.select(F.col(list_col).alias("_listed")).distinct(), max_broadcast_rows)
    out = df
    for k in keys:
        out = out.join(values, _col(k) == F.col("_listed"), "left_anti")
    return out


def either_key_join(df: DataFrame, dim: DataFrame, keys: list, dim_key: str, key_name: str = "_key",
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One output row per (fact row, dim row) where the dim key equals any of ``keys``.

    Equivalent to a join on ``k1 = d OR k2 = d`` but planned as an equi-join: each fact row
    is exploded into its distinct key values, so a row matching through several keys still
    pairs once with each dim row.
    """
    exploded = df.withColumn(key_name, F.explode(F.array_distinct(F.array(*[_col(k) for k in keys]))))
    d = small_side(dim, max_broadcast_rows)
    return exploded.join(d, F.col(key_name) == d[dim_key], "inner")


def threshold_semi_join(df: DataFrame, rules: DataFrame, predicate,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` for which some ``rules`` row satisfies ``predicate(df, rules)``.

    Rules carry no join key, so this is a broadcast nested-loop semi join; it should run
    after aggregation, when ``df`` holds one row per key.
    """
    r = small_side(rules, max_broadcast_rows)
    return df.join(r, predicate(df, r), "left_semi")
