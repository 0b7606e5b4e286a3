"""Corpus-wide hash lookups that avoid shuffling one row per hash.

Documents are partitioned into blocks and the hash range into shards, both of bounded size. A block
sends each shard one request: arrays with one element per distinct hash in that shard's range.
The shard returns one result per element, in order, so the response can omit the hashes. Each
hash is shuffled once per block, regardless of its frequency.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import flatten_lists, list_array, run_starts
from loglathe.llm.memory import release_memory
from loglathe.operators.joins import plan_salting
from loglathe.sources.folders import materialize

MIN_BLOCKS = 8
MIN_BLOCK_BYTES = 4 << 20
HOT_KEY_ROWS = 500
ROUTING_SCHEMA = "block int, shard int"


def choose_block_count(n_bytes: int | None) -> int:
    """Return the number of blocks for an input of `n_bytes`.

    The target block size is 4 MB. Above 400 GB it grows with the square root of the input size, to
    64 MB at 100 TB, so that routing overhead never outweighs the payload of a request.
    """
    n_bytes = n_bytes or 0
    return max(
        MIN_BLOCKS, math.ceil(n_bytes / max(MIN_BLOCK_BYTES, 6.4 * math.sqrt(n_bytes)))
    )


def assign_block(n_blocks: int, *columns: str | Column) -> Column:
    """Hash `columns` to a block ID. It depends only on their values, so it is stable on retry."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_blocks)).cast("int")


def with_blocks(
    df: DataFrame, n_blocks: int, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add a `block` column by hashing `keys` and `value_cols`, spreading hot keys over all blocks.

    Rows with a hot key may be identical, so they are assigned by position instead. That
    assignment is materialized to keep it stable across task retries.
    """
    by_value = df.withColumn("block", assign_block(n_blocks, *keys, *value_cols))
    salting = plan_salting(df, keys, HOT_KEY_ROWS)
    if not salting.hot_hashes:
        return by_value
    by_position = assign_block(n_blocks, F.monotonically_increasing_id())
    hot_df = materialize(
        df.filter(salting.is_hot()).withColumn("block", by_position), "hot-rows"
    )
    return by_value.filter(~salting.is_hot()).union(hot_df)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes by their upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def build_shard_requests(
    block: int, hashes: np.ndarray, n_shards: int, **payloads: np.ndarray
) -> pa.Table:
    """Build `block, shard` rows with one array column per payload.

    `hashes` must be sorted, and each payload must have one value per hash.
    """
    shards = assign_shards(hashes, n_shards)
    starts = run_starts(shards)
    lengths = np.diff(starts, append=len(shards))
    routing = {"block": np.full(len(starts), block, np.int32), "shard": shards[starts]}
    return pa.table(
        routing
        | {name: list_array(values, lengths) for name, values in payloads.items()}
    )


def process_shard_requests(
    requests: DataFrame, handler: Callable[..., np.ndarray], result_type: str
) -> DataFrame:
    """Run `handler` on each shard's requests and return `block, shard, answers` rows.

    `handler` takes the flattened payloads as keyword arguments and returns one result per element.
    """
    payload_cols = requests.columns[2:]

    def process_shard(shard: pa.Table) -> pa.Table:
        results = handler(**{name: flatten_lists(shard[name]) for name in payload_cols})
        per_request = list_array(
            results, pc.list_value_length(shard[payload_cols[0]]).to_numpy()
        )
        return shard.select(["block", "shard"]).append_column("answers", per_request)

    return requests.groupBy("shard").applyInArrow(
        process_shard, f"{ROUTING_SCHEMA}, answers array<{result_type}>"
    )


def apply_shard_responses(
    blocks: DataFrame,
    responses: DataFrame,
    handler: Callable[[pa.Table, np.ndarray], pa.Table],
    schema,
) -> DataFrame:
    """Call `handler` with each block and its shard results, in the order of the hashes it sent."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        result = handler(
            block, flatten_lists(block_responses.sort_by("shard")["answers"])
        )
        release_memory()
        return result

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
