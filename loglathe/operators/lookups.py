"""Look up every key in an array column without shuffling one row per key."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.operators.joins import MAX_BROADCAST_ROWS, attach


def lookup_array_values(
    df: DataFrame,
    keys: Column,
    lookup: DataFrame,
    output_col: str,
    min_uses: int = 0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add an array `output_col` with the lookup value for each of a row's `keys`, or 0 if missing.

    `df` must have a materialized, unique `id`. `lookup` is a materialized table of longs: a unique
    `key`, a non-zero `value`, and the key's frequency, `uses`. The most frequent keys with at least
    `min_uses` are broadcast. Only the rest are joined, then collected into one array per row.
    """
    uses = F.col("uses")
    n_keys, total_uses, lowest_uses = lookup.agg(
        F.count("*"), F.sum(uses), F.min(uses)
    ).first()
    threshold = (
        max(min_uses, total_uses / max_broadcast_rows)
        if n_keys > max_broadcast_rows
        else min_uses
    )
    lookup_udf = _build_value_lookup(lookup.where(uses >= threshold))
    if not n_keys or lowest_uses >= threshold:
        return df.withColumn(output_col, lookup_udf(keys))

    probed = df.select("id", keys.alias("key"), lookup_udf(keys).alias("value"))
    exploded = probed.select(
        "id", F.posexplode(F.arrays_zip("key", "value")).alias("at", "pair")
    )
    misses = exploded.where("pair.value = 0").select("id", "at", "pair.key")
    joined_values = (
        attach(misses, lookup.where(uses < threshold), ["key"], "inner")
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "value")).alias("_fetched"))
    )
    return df.join(joined_values, "id", "left").select(
        *df.columns, lookup_udf(keys, "_fetched").alias(output_col)
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.append(
        0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    ).astype(np.int32)


def _build_value_lookup(lookup: DataFrame) -> Callable[..., Column]:
    """Build a UDF that maps keys to values from a small broadcast `lookup` or from joined values."""
    table = lookup.select("key", "value").toArrow()
    # The index returns -1 for an unknown key, which selects the appended default of 0.
    index_and_values = pd.Index(table["key"].to_numpy()), np.append(
        table["value"].to_numpy(), 0
    )
    broadcast_lookup = lookup.sparkSession.sparkContext.broadcast(index_and_values)

    def lookup_values(*columns: pa.Array) -> pa.Array:
        (index, broadcast_values), (keys, *joined_values) = (
            broadcast_lookup.value,
            columns,
        )
        offsets = list_offsets(keys)
        values = broadcast_values[index.get_indexer(keys.flatten().to_numpy())]
        for pairs in joined_values:
            positions, overrides = (
                field.to_numpy() for field in pairs.flatten().flatten()
            )
            values[
                np.repeat(offsets[:-1], np.diff(list_offsets(pairs))) + positions
            ] = overrides
        return pa.ListArray.from_arrays(offsets, values)

    return F.arrow_udf(lookup_values, "array<bigint>")
