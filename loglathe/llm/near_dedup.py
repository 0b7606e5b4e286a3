"""Near-duplicate document clustering using SetSketch LSH over word shingles.

1. Sketch every document and deduplicate identical shingle sets, keeping the smallest `doc_id`.
2. Split the registers into bands. Documents that match on an entire band share an LSH bucket.
3. Pair each document with the smallest id in any of its buckets. Prune unlikely pairs using the
   joint likelihood of the two sketches, and verify the rest against the full shingle sets.
4. Buckets whose members are now all connected are resolved, regardless of size. Unresolved buckets
   can also be large, e.g. due to boilerplate. Instead of capping them or generating all pairs,
   regroup their members by rarest shingles (prefix filtering, which loses no edges) and compare
   them against a few leaders at a time until every group is connected or exhausted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import (
    HashGroups,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts,
    to_utf8_bytes,
    window_hashes,
    with_text_results,
    word_digests,
)
from loglathe.llm.set_sketch import JointEstimate, sketch_sets
from loglathe.llm.shards import (
    ROUTING_SCHEMA,
    assign_block,
    choose_block_count,
    build_shard_requests,
    process_shard_requests,
    apply_shard_responses,
)
from loglathe.llm.tables import (
    Materializer,
    restore_passthrough_columns,
    alias_passthrough_columns,
    work_tables,
)
from loglathe.operators.graphs import find_connected_components
from loglathe.operators.joins import (
    attach,
    broadcast_or_salted_join,
    broadcast_if_small,
    plan_salting,
)
from loglathe.operators.ordering import top_per_group
from loglathe.sources.folders import materialize

# Prune a pair if the likelihood ratio of the threshold to the best estimate is at most this value.
ERROR_PROBABILITY = 1e-7
FIRST_LEADERS, MAX_LEADERS = 4, 512
PAIRS_PER_SALT = 2_000
# Broadcast threshold for the total register size of all documents in candidate pairs.
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the defaults, the probability that a pair shares no bucket is 2e-6 at the threshold and
    5e-9 at a similarity of 0.8. A lower threshold requires fewer registers per band.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_registers: int = 5

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(
                f"settings must be positive, and at most 100 percent: {self}"
            )

    @property
    def n_registers(self) -> int:
        """Number of registers per sketch. Each register takes two bytes."""
        return self.n_bands * self.band_registers


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, kept` for every row.

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII
    letters lowercased. A shorter text forms a single shingle. Two documents share an edge if their
    Jaccard similarity is at least `min_percent` percent. `component_id` is the smallest `doc_id`
    in the connected component, and that document is marked as `kept`.

    Null and blank texts have no shingles or edges. Long texts are not truncated. A row with a null
    `doc_id` has no edges or component and is kept. Rows with the same `doc_id` each produce an
    output row and share their edges. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    with work_tables(docs.sparkSession, "near-duplicates") as materializer:
        sketches = materializer(_compute_sketches(texts, config, with_shingles=False))
        components = _SimilaritySearch(config, materializer).components(texts, sketches)
        labelled = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        results = labelled.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return materialize(results, "components")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as `kept`, with all their original columns."""
    duplicate_ids = (
        near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    aliased_docs = alias_passthrough_columns(docs, "doc_id")
    return restore_passthrough_columns(
        aliased_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti"),
        docs,
    )


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    (word_hashes, _), n_words = word_digests(text.lower() for text in texts)
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    offsets = lengths_to_offsets(n_words).tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < shingle_size:
            sets.append(window_hashes(word_hashes[start:end], end - start)[:1])
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return sets


class _SimilaritySearch:
    """A single run of the near-duplicate similarity search.

    Candidate groups are stored as `key, node, size, reach` rows, where `reach` is the maximum set
    size a member can match within that group. Two members can match in a group only if neither
    one's `size` exceeds the other's `reach`.
    """

    def __init__(self, config: SimilarityConfig, materializer: Materializer):
        self._likeness, self._store = config, materializer
        self._has_shared_ids = False

    def components(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return `node, component` for every document connected to one with a smaller id."""
        materializer = self._store
        nodes, duplicate_edges = self._distinct_sets(sketches)
        buckets = self._buckets(nodes)
        node_leaders = materializer(
            buckets.groupBy("node").agg(F.min("first").alias("leader"))
        )
        sets = self._full_sets(texts, node_leaders.select("node"))

        edges = self._links(node_leaders.filter(F.col("leader") < F.col("node")), sets)
        components = find_connected_components(
            duplicate_edges.union(edges).toDF("a", "b")
        )
        unresolved_nodes = (
            self._contested(buckets, components).select("node", "component").distinct()
        )
        groups = self._rare_shingle_groups(
            sets.join(broadcast_if_small(materializer(unresolved_nodes)), "node")
        )

        # Start with the highest-overlap members as leaders, since they tend to connect all matches.
        # Later rounds rank each group's largest component last, as it needs no self-comparison.
        is_deferred = F.lit(False)
        n_leaders = FIRST_LEADERS
        while not groups.isEmpty():
            candidates = materializer(self._contested(groups, components))
            if candidates.isEmpty():
                break
            pairs, groups = self._face_leaders(candidates, is_deferred, n_leaders)
            components = self._merged(components, self._links(pairs, sets))
            is_deferred = F.col("in_largest")
            n_leaders = min(16 * n_leaders, MAX_LEADERS)
        return components

    def _distinct_sets(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one `node` per distinct shingle set, and `doc_id, node` edges for duplicates."""
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )
        nodes = self._store(
            valid_sketches.groupBy("digest", "size", "registers").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("n")
            )
        )
        duplicated_sets = nodes.filter(F.col("n") > 1).select("digest", "node")
        duplicates = broadcast_or_salted_join(
            valid_sketches.select("doc_id", "digest"),
            duplicated_sets,
            ["digest"],
            "inner",
        )
        return nodes, duplicates.select("doc_id", "node")

    def _buckets(self, nodes: DataFrame) -> DataFrame:
        """Return members of multi-node LSH buckets, with the bucket's smallest node as `first`."""
        config, band = self._likeness, F.col("band")
        bands = F.explode(F.sequence(F.lit(0), F.lit(config.n_bands - 1)))
        band_bytes = F.lit(2 * config.band_registers)
        members = nodes.withColumn("band", bands).select(
            F.xxhash64(
                band, F.substr("registers", band * band_bytes + 1, band_bytes)
            ).alias("key"),
            "node",
            "size",
        )
        bucket_stats = members.groupBy("key").agg(
            F.min("node").alias("first"), F.count("*").alias("n")
        )
        shared_buckets = self._store(bucket_stats.filter(F.col("n") > 1).drop("n"))
        max_match_size = F.expr(f"size * 100 div {config.min_percent}")
        buckets = self._store(
            broadcast_or_salted_join(members, shared_buckets, ["key"], "inner")
        )
        return buckets.withColumn("reach", max_match_size)

    def _full_sets(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute the nodes' full shingle sets, deduplicating rows to avoid join fan-out."""
        node_texts = texts.withColumnRenamed("doc_id", "node")
        candidate_texts = node_texts.join(
            broadcast_if_small(nodes), "node", "left_semi"
        )
        sets = self._store(
            _compute_sketches(
                candidate_texts, self._likeness, with_shingles=True
            ).filter("size > 0")
        )
        self._has_shared_ids = sets.count() > nodes.count()
        return self._store(sets.distinct()) if self._has_shared_ids else sets

    def _contested(self, groups: DataFrame, components: DataFrame) -> DataFrame:
        """Return members that could still merge components, adding `component` and `in_largest`."""
        members = groups.select("key", "node", "size", "reach")
        labelled = broadcast_or_salted_join(members, components, ["node"])
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        component_stats = labelled.groupBy("key", "component").agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        group_stats = component_stats.groupBy("key").agg(
            F.count("*").alias("n_components"),
            F.max_by("component", "n").alias("largest"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
        )
        unresolved_groups = self._store(group_stats.filter(F.col("n_components") > 1))
        size_filter = (F.col("min_size") <= F.col("reach")) & (
            F.col("size") <= F.col("max_reach")
        )
        in_largest = (F.col("component") == F.col("largest")).alias("in_largest")
        candidates = broadcast_or_salted_join(
            labelled, unresolved_groups, ["key"], "inner"
        ).filter(size_filter)
        return candidates.select(*labelled.columns, in_largest)

    def _rare_shingle_groups(self, sets: DataFrame) -> DataFrame:
        """Group sets by prefix shingles: those that could be the rarest a matching pair shares."""
        min_percent = self._likeness.min_percent
        n_blocks = choose_block_count(sets.agg(8 * F.sum("size")).first()[0])
        blocks = sets.select(
            "node",
            "component",
            "size",
            "shingles",
            assign_block(n_blocks, "node").alias("block"),
        )

        def count_shingles(block: pa.Table) -> pa.Table:
            return _shingle_counts(block, n_blocks)

        counts = blocks.groupBy("block").applyInArrow(
            count_shingles,
            f"{ROUTING_SCHEMA}, keys array<long>, counts array<long>, lows array<long>, highs array<long>",
        )
        return self._store(
            apply_shard_responses(
                blocks,
                process_shard_requests(counts, _frequency_rank, "tinyint"),
                lambda block, frequency_ranks: _select_prefix_shingles(
                    block, frequency_ranks, min_percent
                ),
                "key long, node long, size long, reach long",
            )
        )

    def _face_leaders(
        self, groups: DataFrame, is_deferred: Column, n_leaders: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate `node, leader` pairs, and the groups with their leaders removed."""
        size_ratio = (F.col("size") / F.col("reach")).alias("narrowness")
        prioritized = groups.withColumn(
            "turn", F.struct(is_deferred.alias("waits"), size_ratio, "node")
        )
        leader = F.struct("turn", "component", "size", "reach").alias("leader")
        top_members = top_per_group(prioritized, ["key"], ["turn"], n_leaders)
        leaders = self._store(top_members.select("key", "place", leader))
        followers = broadcast_or_salted_join(
            prioritized, leaders, ["key"], "inner"
        ).filter("leader.turn < turn")
        pairs = followers.filter(
            (F.col("component") != F.col("leader.component"))
            & (F.col("size") <= F.col("leader.reach"))
            & (F.col("leader.size") <= F.col("reach"))
        ).select("node", F.col("leader.turn.node").alias("leader"))
        return self._store(pairs.distinct()), followers.filter(
            F.col("place") == n_leaders
        )

    def _links(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Filter candidate pairs by the joint sketch estimate, then by exact Jaccard similarity."""
        min_percent = self._likeness.min_percent

        def passes_sketch_filter(left: pa.Array, right: pa.Array) -> pa.Array:
            registers = [
                _stack_registers(side.field("registers")) for side in (left, right)
            ]
            sizes = [side.field("size").to_numpy() for side in (left, right)]
            return pa.array(
                JointEstimate(*registers, *sizes).may_reach(
                    min_percent / 100, ERROR_PROBABILITY
                )
            )

        def passes_jaccard_filter(left: pa.Array, right: pa.Array) -> pa.Array:
            is_match = [
                _meets_jaccard_threshold(a.as_py(), b.as_py(), min_percent)
                for a, b in zip(left, right)
            ]
            return pa.array(is_match, pa.bool_())

        if not (n_pairs := pairs.count()):
            return pairs
        can_broadcast = (
            2 * n_pairs * 2 * self._likeness.n_registers <= MAX_BROADCAST_BYTES
        )
        endpoints = pairs.select(F.explode(F.array("node", "leader")).alias("node"))
        candidate_sets = sets.join(
            F.broadcast(endpoints) if can_broadcast else endpoints.distinct(),
            "node",
            "left_semi",
        )
        sketches = candidate_sets.select("node", F.struct("registers", "size"))
        filters = [
            (
                passes_sketch_filter,
                F.broadcast(sketches) if can_broadcast else sketches,
            ),
            (passes_jaccard_filter, candidate_sets.select("node", "shingles")),
        ]
        salting_plan = plan_salting(pairs, ["leader"], PAIRS_PER_SALT)
        for predicate, lookup in filters:
            with_leader = salting_plan.attach(
                pairs, lookup.toDF("leader", "other"), "inner"
            )
            joined = attach(with_leader, lookup.toDF("node", "own"), ["node"], "inner")
            condition = F.arrow_udf(predicate, "boolean")("own", "other")
            filtered = joined.filter(condition).select("node", "leader")
            pairs = self._store(
                filtered.distinct() if self._has_shared_ids else filtered
            )
        return pairs

    def _merged(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge components connected by new edges, contracting each one to a single node."""
        if edges.isEmpty():
            return components
        component_edges = _relabel_with_components(
            _relabel_with_components(edges, "node", components), "leader", components
        )
        merged_components = find_connected_components(component_edges.toDF("a", "b"))
        return self._store(
            _relabel_with_components(components, "component", merged_components).union(
                merged_components
            )
        )


def _relabel_with_components(
    rows: DataFrame, name: str, components: DataFrame
) -> DataFrame:
    """Replace the node ids in column `name` with their component ids."""
    labelled = broadcast_or_salted_join(rows, components.toDF(name, "label"), [name])
    return labelled.withColumn(name, F.coalesce("label", name)).drop("label")


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, with_shingles: bool
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `registers`, and `shingles` or `digest`."""
    shingle_size = config.shingle_words
    n_registers = config.n_registers
    output_col, encode_set = (
        ("shingles", bytes) if with_shingles else ("digest", xxhash.xxh3_128_digest)
    )

    def sketch_batch(batch: pa.Array) -> tuple:
        sets = shingle_sets(to_utf8_bytes(batch), shingle_size)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = sketch_sets(np.concatenate(sets), sizes, n_registers)
        return (
            sizes,
            [row.tobytes() for row in registers],
            [encode_set(s.data) for s in sets],
        )

    schema = f"size long, registers binary, {output_col} binary"
    return with_text_results(texts, sketch_batch, schema).drop("text")


def _stack_registers(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(
        len(registers), -1
    )


def _meets_jaccard_threshold(first: bytes, second: bytes, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least `min_percent` percent."""
    sorted_hashes = np.sort(np.frombuffer(first + second, np.uint64))
    n_common = np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    return bool(100 * n_common >= min_percent * (len(sorted_hashes) - n_common))


def _flatten_shingles(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64)


def _shingle_counts(block: pa.Table, n_shards: int) -> pa.Table:
    """Build shard requests with the count and min/max component id of each shingle in a block."""
    groups = HashGroups(_flatten_shingles(block))
    components = np.repeat(
        block["component"].to_numpy(), block["size"].to_numpy()
    ).astype(np.int64)
    return build_shard_requests(
        block["block"][0].as_py(),
        groups.parts[0],
        n_shards,
        keys=groups.parts[0].view(np.int64),
        counts=groups.sizes,
        lows=groups.reduce(np.minimum, components),
        highs=groups.reduce(np.maximum, components),
    )


def _frequency_rank(
    keys: np.ndarray, counts: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return each shingle's log-scaled frequency rank, or 0 if it occurs in only one component."""
    groups = HashGroups(keys)
    is_shared = groups.reduce(np.minimum, lows) < groups.reduce(np.maximum, highs)
    rank = 1 + 2 * np.log2(groups.reduce(np.add, counts))
    return groups.spread((rank * is_shared).astype(np.int8))


def _select_prefix_shingles(
    block: pa.Table, frequency_ranks: np.ndarray, min_percent: int
) -> pa.Table:
    """Apply positional prefix filtering, with shingles globally ordered by ascending frequency.

    If a shingle is the rarest that two sets share, their intersection is bounded by the number of
    shingles from that position onward. This bounds the other set's size, returned as `reach`.
    """
    shingles = _flatten_shingles(block)
    sizes = block["size"].to_numpy()
    set_indices = lengths_to_parent_indices(sizes)
    frequency_ranks = HashGroups(shingles).spread(frequency_ranks)
    # Each set is already sorted by hash and lexsort is stable, so ties are broken by hash.
    order = np.lexsort((frequency_ranks, set_indices))
    n_remaining = np.cumsum(sizes)[set_indices] - np.arange(len(shingles))
    set_size = sizes[set_indices]
    prefix_mask = (frequency_ranks[order] > 0) & (
        100 * n_remaining >= min_percent * set_size
    )
    return pa.table(
        {
            "key": shingles[order][prefix_mask].view(np.int64),
            "node": block["node"].cast(pa.int64()).take(set_indices[prefix_mask]),
            "size": set_size[prefix_mask],
            "reach": (n_remaining * (100 + min_percent) // min_percent - set_size)[
                prefix_mask
            ],
        }
    )
