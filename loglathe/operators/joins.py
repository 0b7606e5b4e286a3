"""Broadcast and salted joins for data with skewed join keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 100_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 100


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly count a narrow DataFrame and broadcast it if small. Otherwise Spark shuffles it."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits a hot key
    across several tasks. This skew handling requires both sides to come directly from a shuffle,
    which is not the case for a lookup just grouped by the join keys. Null-safe keys are hashed
    differently from plain ones, which forces a separate shuffle of the lookup.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


class SaltingPlan(NamedTuple):
    """A plan for salting a table's hot keys. Affects only partitioning, not the join result."""

    keys: Sequence[str]
    hot_hashes: list[int]
    n_salts: int

    def is_hot(self) -> Column:
        """Return whether a row has one of the hot keys."""
        return _key_hash(self.keys).isin(self.hot_hashes)

    def attach(
        self, rows: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join with `attach`, salting the hot keys and replicating only their lookup rows."""
        if not self.hot_hashes:
            return attach(rows, lookup, self.keys, how)
        salt_count = F.when(self.is_hot(), self.n_salts).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), salt_count))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return attach(salted, replicated, [*self.keys, "_salt"], how).drop("_salt")


def plan_salting(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> SaltingPlan:
    """Find the hot keys of a table, in one pass with a frequent-items sketch."""
    sketch = F.call_function("approx_top_k", _key_hash(keys), F.lit(MAX_HOT_KEYS))
    (frequent_items,) = rows.agg(sketch).first()
    hot_key_counts = {
        key_hash: n for key_hash, n in frequent_items if n > rows_per_salt
    }
    n_salts = math.ceil(max(hot_key_counts.values(), default=1) / rows_per_salt)
    return SaltingPlan(keys, list(hot_key_counts), min(n_salts, MAX_SALTS))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted `attach` of materialized, mostly distinct rows to a lookup too large to broadcast."""
    return plan_salting(rows, keys, rows_per_salt).attach(rows, lookup, how)


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized lookup with `attach`, broadcasting if small and salting otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return attach(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
