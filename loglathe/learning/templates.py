"""Mine log templates from raw messages without hand-written masks.

Across the distinct messages of a logger class, a template's fixed words occur more often at their
positions than its parameter values do. Each message is therefore a path in a prefix tree, ordered
by descending word frequency, with equally frequent words grouped into one step. A template is a
shared prefix, and its parameters begin where the paths fan out. A parameter can appear at any
position and can contain numbers, ids or ordinary words.

Frequencies are computed over distinct messages, so duplicates of one message do not affect others.
The parameter values of a large template (one with many messages) can be more frequent than the
fixed words of a small one. Large templates are therefore learned first, and frequencies are then
recomputed over the remaining messages.

Each message remains a single row holding its lines and word counts. Its path is recomputed from
that row on demand, and is never shuffled or materialized.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.deliveries import LINE_KEY, group_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach, broadcast_or_salted_join
from loglathe.operators.lookups import lookup_array_values, list_offsets
from loglathe.session import small_tasks
from loglathe.sources.folders import (
    materialize,
    passing_table,
    save,
    create_scratch_folder,
)
from loglathe.sources.tables import read_log_lines

PLACEHOLDER = "<*>"
SEPARATOR = r"[\s=/]+"
# Minimum entry count for fixed words. At a fan-out, they need this many distinct messages.
MIN_SUPPORT = 5
# A node is not a fan-out if this fraction of its paths goes to one child or to a few children.
MOST, FEW_CHOICES = 0.9, 5
# Templates whose message counts are within this factor are learned in the same pass.
SIZE_FACTOR = 16
# In a template with parameters, fewer fixed characters than this are treated as coincidental,
# e.g. a shared prefix of random text.
MIN_FIXED_CHARS = 3
# Counts of words that occur in fewer messages than this are not worth broadcasting.
MIN_BROADCAST_USES = 100
# Bit flags in a node's `mark`: the node is fixed text, or is deferred to a later pass.
_IS_WORDING, _WAITS = 1, 2
_PATH_STEPS_SCHEMA = (
    "array<struct<count: bigint, width: bigint, parent: bigint, node: bigint>>"
)


def group_entries_by_message(lines: DataFrame) -> DataFrame:
    """Group entries by `message` and `source` (the logger class) using `group_distinct_lines`.

    Each row gets an `id`. The result is materialized to keep the ids stable.
    """
    entries = strict_entries(lines).withColumn(
        "source", F.substring_index("logger", ".", -1)
    )
    grouped = group_distinct_lines(entries, ["message", "source"])
    return materialize(
        grouped.withColumn("id", F.monotonically_increasing_id()), "entries"
    )


def learn_templates(entries: DataFrame) -> DataFrame:
    """Return `id, lines, n, template, parameters` for each row of `group_entries_by_message`.

    `n` is the row's line count. Substituting `parameters` into the placeholders reconstructs the
    message. Adjacent variable words share one placeholder, and a message that matches no template
    becomes a single placeholder.
    """
    is_unsplit = F.col("part").isNull()
    n_lines = F.size("lines").cast("long").alias("n")
    root = F.xxhash64("source").alias("root")
    parts = entries.filter(~is_unsplit)
    hot_messages = parts.groupBy("source", "message").agg(
        F.min("id").alias("id"),
        F.sum(n_lines).alias("n"),
        F.collect_list("id").alias("part_ids"),
    )
    hot_messages = materialize(
        hot_messages.select("id", root, "message", "n", "part_ids"), "floods"
    )
    unsplit_messages = entries.filter(is_unsplit).select(
        "id", root, "message", n_lines, "lines"
    )
    templated = _infer_templates(
        unsplit_messages.unionByName(hot_messages, allowMissingColumns=True)
    )

    template_cols = ["template", "parameters"]
    part_templates = templated.select(F.explode("part_ids").alias("id"), *template_cols)
    unsplit_results = templated.filter(F.col("part_ids").isNull()).select(
        "id", "lines", n_lines, *template_cols
    )
    return unsplit_results.union(
        parts.join(part_templates, "id").select("id", "lines", n_lines, *template_cols)
    )


def run_learned_message_templates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Learn and save log templates, and return each entry's template and parameters."""
    work_dir = work_dir or create_scratch_folder(spark, "templates")
    lines = read_log_lines(spark, data_dir)
    with small_tasks(spark, lines.count()):
        templated = learn_templates(group_entries_by_message(lines))
    templated = templated.withColumn("template_id", F.xxhash64("template"))
    template_counts = templated.groupBy("template_id", "template").agg(
        F.sum("n").alias("n")
    )
    save(template_counts, f"{work_dir}/templates")
    line_keys = F.inline("lines").alias(*LINE_KEY)
    return templated.select(line_keys, "template_id", "template", "parameters")


def _infer_templates(messages: DataFrame) -> DataFrame:
    """Infer `template, parameters` for each distinct `message`, reprocessing deferred messages."""
    results = []
    n_remaining = messages.count()
    is_deferred = F.col("waits")
    deferred_message = F.when(is_deferred, F.col("message"))
    while True:
        with passing_table(_with_word_counts(messages), "counted") as counted:
            rendered = _render_templates(
                _with_fixed_positions(counted), *messages.columns, "waits"
            )
            pass_result = materialize(
                rendered.withColumn("message", deferred_message), "judged"
            )
        messages = pass_result.filter(is_deferred).select(messages.columns)
        n_previous = n_remaining
        n_remaining = messages.count()
        if n_remaining in (0, n_previous):
            return reduce(DataFrame.union, [*results, pass_result])
        results.append(pass_result.filter(~is_deferred))


def _words() -> Column:
    """Hash each word of `message` with its position and the `root` of its logger class."""
    return F.transform(
        F.split("message", SEPARATOR), lambda word, pos: F.xxhash64("root", pos, word)
    )


def _with_word_counts(messages: DataFrame) -> DataFrame:
    """Add `others`: for each word, how many other messages of the class have it at that position."""
    words = messages.select(F.explode(_words()).alias("key"))
    repeated_words = materialize(
        words.groupBy("key").count().filter(F.col("count") > 1), "words"
    )
    lookup = repeated_words.selectExpr("key", "count - 1 AS value", "count AS uses")
    return lookup_array_values(messages, _words(), lookup, "others", MIN_BROADCAST_USES)


def _build_path_steps(roots: pa.Array, words: pa.Array, others: pa.Array) -> pa.Array:
    """Build each message's path through the prefix tree.

    A step links `parent` to `node` and covers `width` words with the same `count`. A node's id is
    a hash of the root and all words on the path to that node.
    """
    offsets = list_offsets(words)
    counts = others.flatten().to_numpy() + 1
    row_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
    order = np.lexsort((-counts, row_indices))
    counts = counts[order]
    hashes = words.flatten().to_numpy()[order]
    starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(counts, prepend=0)
    )
    widths = np.diff(starts, append=len(counts))
    prefix_xor = np.append(0, np.bitwise_xor.accumulate(hashes))
    base_hashes = (roots.to_numpy() ^ prefix_xor[offsets[:-1]])[row_indices[starts]]
    steps = pa.StructArray.from_arrays(
        [
            counts[starts],
            widths,
            base_hashes ^ prefix_xor[starts],
            base_hashes ^ prefix_xor[starts + widths],
        ],
        ["count", "width", "parent", "node"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), steps
    )


def _with_fixed_positions(messages: DataFrame) -> DataFrame:
    """Add `fixed` (word positions before the first variable step) and `waits` (deferral flag)."""
    steps = F.arrow_udf(_build_path_steps, _PATH_STEPS_SCHEMA)(
        "root", _words(), "others"
    )
    with passing_table(
        _build_tree_nodes(messages.select("root", "n", F.inline(steps))), "nodes"
    ) as nodes:
        flags_by_node = (
            _select_fixed_nodes(nodes)
            .union(_select_deferred_nodes(nodes))
            .groupBy(F.col("node").alias("key"))
        )
        value = F.bit_or("mark").cast("long")
        uses = F.max("n_messages")
        lookup = materialize(
            flags_by_node.agg(value.alias("value"), uses.alias("uses")), "marks"
        )

    def count_if_variable(others: Column, flags: Column) -> Column:
        return F.when(flags.bitwiseAND(_IS_WORDING) == 0, others + 1).otherwise(0)

    step_counts = F.sort_array(F.array_distinct("others"), asc=False)
    classification = F.struct(
        F.array_max(F.zip_with(step_counts, "marks", count_if_variable)).alias(
            "variable"
        ),
        (F.get("marks", 0).bitwiseAND(_WAITS) != 0).alias("waits"),
    )
    flagged = lookup_array_values(messages, steps["node"], lookup, "marks")
    fixed_positions = F.transform(
        "others", lambda others, pos: F.when(others + 1 > F.col("variable"), pos)
    )
    classified = flagged.select("*", F.inline(F.array(classification)))
    return classified.withColumn("fixed", F.array_compact(fixed_positions))


def _build_tree_nodes(steps: DataFrame) -> DataFrame:
    """Aggregate path steps into tree nodes with message and entry counts.

    Words unique to a message with fewer than `MIN_SUPPORT` entries are never fixed. Such steps are
    numerous, so they are collapsed into one null node per parent, with an entry count of zero.
    """
    is_candidate = (F.col("count") > 1) | (F.col("n") >= MIN_SUPPORT)
    node_cols = (
        F.when(is_candidate, F.col(name)).alias(name) for name in ("node", "width")
    )
    n_entries = F.sum(F.when(is_candidate, F.col("n")).otherwise(0))
    return steps.groupBy("root", "parent", "count", *node_cols).agg(
        F.count("*").alias("n_messages"), n_entries.alias("n_entries")
    )


def _select_fixed_nodes(nodes: DataFrame) -> DataFrame:
    """Select the nodes whose words are fixed, provided their ancestors are also fixed."""
    n_messages = F.col("n_messages")
    is_supported = F.col("n_entries") >= MIN_SUPPORT
    branch_stats = nodes.groupBy("parent").agg(
        F.sum(n_messages).alias("total"),
        F.max(F.when(is_supported, n_messages)).alias("largest"),
        F.count_if(is_supported).alias("n_choices"),
        F.sum(F.when(is_supported, n_messages)).alias("covered"),
    )
    largest_child = branch_stats.select(
        F.col("parent").alias("node"), F.col("largest").alias("onward")
    )
    candidates = attach(
        attach(nodes.filter(is_supported), branch_stats, ["parent"]),
        largest_child,
        ["node"],
    )

    min_coverage = MOST * F.col("total")
    is_top_level = F.col("parent") == F.col("root")
    has_low_fanout = (F.col("n_choices") <= FEW_CHOICES) & (
        F.col("covered") >= min_coverage
    )
    # Words that co-occur distinguish templates, regardless of how many siblings the node has.
    is_phrase = F.col("width") > 1
    has_message_support = n_messages >= MIN_SUPPORT
    has_cooccurrence = is_phrase | (F.col("onward") >= MOST * n_messages)
    is_distinctive = (
        is_top_level & (has_message_support | is_phrase)
        | has_message_support & has_cooccurrence
    )
    fixed_nodes = candidates.filter(
        (n_messages >= min_coverage) | has_low_fanout | is_distinctive
    )
    return fixed_nodes.select("node", "n_messages", F.lit(_IS_WORDING).alias("mark"))


def _select_deferred_nodes(nodes: DataFrame) -> DataFrame:
    """Select top-level nodes whose messages should be recounted without the large templates.

    A node is deferred if its word count comes mainly from later steps of other paths. Much smaller
    templates are then deferred too, because the misrouted messages may belong to them.
    """
    count = F.col("count")
    top_level_nodes = nodes.filter(F.col("parent") == F.col("root"))
    is_inflated = (count > MIN_SUPPORT) & (count > 2 * F.col("n_messages"))
    threshold = F.least(
        F.max(F.when(is_inflated, count).otherwise(0)), F.max(count) / SIZE_FACTOR
    )
    thresholds = top_level_nodes.groupBy("root").agg(threshold.alias("bar"))
    is_small = (count > 1) & (count <= F.col("bar"))
    deferred_nodes = broadcast_or_salted_join(
        top_level_nodes, thresholds, ["root"]
    ).filter(is_inflated | is_small)
    return deferred_nodes.select("node", "n_messages", F.lit(_WAITS).alias("mark"))


def _render_templates(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and `template, parameters`. The `fixed` positions must be sorted."""
    separators = F.array_prepend(
        F.regexp_extract_all("message", F.lit(SEPARATOR), 0), ""
    )
    tokens = F.struct(
        F.split("message", SEPARATOR).alias("words"), separators.alias("gaps")
    )
    # A possibly empty span of variable words precedes each fixed word and the end of the message.
    spans = F.arrays_zip(
        F.array_prepend(F.transform("fixed", lambda pos: pos + 1), 0).alias("start"),
        F.array_append("fixed", F.size("words")).alias("end"),
    )

    def render_word(pos: Column) -> Column:
        return F.concat_ws("", F.get("gaps", pos), F.get("words", pos))

    def render_span(span: Column) -> Column:
        placeholder = F.concat(F.get("gaps", span["start"]), F.lit(PLACEHOLDER))
        return F.concat_ws(
            "", F.when(is_nonempty(span), placeholder), render_word(span["end"])
        )

    def is_nonempty(span: Column) -> Column:
        return span["start"] < span["end"]

    def extract_parameter(span: Column) -> Column:
        positions = F.sequence(span["start"], span["end"] - 1)
        text = F.array_join(F.transform(positions, render_word), "")
        return F.substr(text, F.length(F.get("gaps", span["start"])) + 1)

    n_fixed_chars = F.aggregate(
        "fixed", F.lit(0), lambda acc, pos: acc + F.length(F.get("words", pos))
    )
    is_spurious = (n_fixed_chars < MIN_FIXED_CHARS) & (
        F.size("fixed") < F.size("words")
    )
    fixed_positions = F.when(is_spurious, F.array()).otherwise(F.col("fixed"))
    tokenized = messages.select("*", F.inline(F.array(tokens))).withColumn(
        "fixed", fixed_positions
    )
    return tokenized.select(
        *passthrough_cols,
        F.array_join(F.transform(spans, render_span), "").alias("template"),
        F.transform(F.filter(spans, is_nonempty), extract_parameter).alias(
            "parameters"
        ),
    )
