"""Graph algorithms implemented as joins and aggregations, regardless of graph size.

Every iteration is checkpointed to the shared folder, which truncates lineage and limits the cost
of a lost executor to one iteration. Each checkpoint is deleted once the next replaces it. A node's
neighbours are never collected into a single list or task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.operators.joins import salted_join, plan_salting
from loglathe.sources.folders import RollingCheckpoint, materialize

PUSHES_PER_ITERATION = 6


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each node of the edges `a, b` connected to a smaller node.

    `component` is the smallest node of the component, and has no row itself. Large-star and
    small-star steps alternate until the graph is a star forest, which is fast even on chains.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    is_not_self_loop = F.col("node") != F.col("component")
    checkpoint = RollingCheckpoint(edges.sparkSession, "links")
    links = checkpoint.replace(oriented_edges.filter(is_not_self_loop).distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = checkpoint.replace(step(links).filter(is_not_self_loop).distinct())
    return links


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return `node, root, depth` for each materialized `node, parent` row that leads to a root.

    A root has a null parent, and every other parent must be a node. Nodes in or below a cycle
    have no root and are omitted. Uses pointer jumping: each iteration doubles the distance that
    a pointer spans. Only unresolved nodes and the nodes they point to are carried into the next
    iteration.

    If the input has a `path` array leading from the parent to the node, the result contains the
    full path from the root. The element shared by two adjacent segments appears once.
    """
    is_root = F.col("parent").isNull()
    is_resolved = F.col("arrived")
    pointers = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
        *{"path"}.intersection(nodes.columns),
    )
    result = pointers.filter(is_resolved)
    jump_checkpoint, pointer_checkpoint = (
        RollingCheckpoint(nodes.sparkSession, label) for label in ("jumps", "pointers")
    )
    while True:
        jumped = jump_checkpoint.replace(
            _jump_pointers(pointers.filter(~is_resolved), pointers)
        )
        n_resolved, n_unresolved = jumped.agg(
            F.count_if(is_resolved), F.count_if(~is_resolved)
        ).first()
        # The shallowest node with a root always resolves next, so no progress means only cycles remain.
        if not n_resolved or not n_unresolved:
            pointer_checkpoint.remove()
            return result.union(jumped.filter(is_resolved)).drop("arrived")
        result = result.union(materialize(jumped.filter(is_resolved), "rooted"))
        unresolved = jumped.filter(~is_resolved)
        resolved = pointers.union(jumped).filter(is_resolved)
        targets = unresolved.select(F.col("root").alias("node")).distinct()
        pointers = pointer_checkpoint.replace(
            unresolved.union(resolved.join(targets, "node"))
        )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank as `node, score` from materialized, distinct edges `source, target, weight`.

    Teleportation and dangling nodes distribute rank uniformly, so they only scale the scores.
    Each node therefore starts with a residual of one, pushes its residual along its outgoing
    edges, and accumulates all its residuals as its score. Iteration stops when the remaining
    residual could change the scores by no more than `tolerance` in total.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    salting_plan = plan_salting(edges, ["source"])
    weighted_edges = salting_plan.attach(edges, out_weights, "inner")
    transitions = materialize(
        weighted_edges.select("source", "target", share), "shares"
    )

    def push_residuals(residuals: DataFrame) -> DataFrame:
        contributions = salting_plan.attach(
            transitions, residuals.withColumnRenamed("node", "source"), "inner"
        )
        inflow = F.sum(F.col("share") * F.col("flow")).alias("flow")
        return contributions.groupBy(F.col("target").alias("node")).agg(inflow)

    nodes = transitions.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    checkpoint = RollingCheckpoint(edges.sparkSession, "scores")
    scores = checkpoint.replace(
        nodes.withColumns({"score": F.lit(1.0), "flow": F.lit(1.0)})
    )
    while True:
        total_score, total_residual = scores.agg(F.sum("score"), F.sum("flow")).first()
        if (
            not total_residual
            or total_residual * damping / (1 - damping) <= tolerance * total_score
        ):
            return scores.select(
                "node", (F.col("score") / (total_score or 1.0)).alias("score")
            )
        partial_scores, residuals = scores.drop("flow"), scores.filter(
            F.col("flow") > 0
        ).drop("score")
        for _ in range(PUSHES_PER_ITERATION):
            residuals = push_residuals(residuals)
            partial_scores = partial_scores.union(residuals)
        by_node = partial_scores.unionByName(
            residuals, allowMissingColumns=True
        ).groupBy("node")
        scores = checkpoint.replace(
            by_node.agg(F.sum("score").alias("score"), F.sum("flow").alias("flow"))
        )


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its target's target."""
    next_pointer = F.struct(*pointers.columns[1:]).alias("onward")
    targets = pointers.select(F.col("node").alias("root"), next_pointer)
    updates = {
        "root": F.col("onward.root"),
        "depth": F.col("depth") + F.col("onward.depth"),
        "arrived": F.col("onward.arrived"),
    }
    if "path" in pointers.columns:
        updates["path"] = F.concat("onward.path", F.slice("path", 2, F.size("path")))
    joined = salted_join(unresolved, targets, ["root"], "inner")
    return joined.withColumns(updates).select(pointers.columns)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = links.select(
        F.posexplode(F.array("component", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_leaf"), F.count("*").alias("n")
    )
    return not degrees.filter((F.col("is_leaf") == 1) & (F.col("n") > 1)).count()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "component")
    joined = salted_join(links, min_neighbours, ["component"])
    return joined.select("node", F.coalesce("smallest", "component").alias("component"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return salted_join(links, _min_neighbours(links), ["node"]).select(
        F.explode(F.array("node", "component")).alias("node"),
        F.col("smallest").alias("component"),
    )
