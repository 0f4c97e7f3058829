"""Build a trie of conversation prefixes to measure what a prefix cache could share and how many tokens it would save.

Conversations are range-partitioned and sorted by their path of turns, so each node's conversations are contiguous.
The trie of the shard boundary (splitter) paths, called the *skeleton*, is broadcast. Every other node falls within one
shard, whose task computes it in a single pass, including subtree sums. For skeleton nodes, each shard emits partial
aggregates that are merged in one aggregation. The number of stages is therefore independent of trie depth, and hot
nodes (the root, a common prefix or a heavily duplicated conversation) are spread over as many shards as they need.

Each turn is encoded as its SHA-256 digest and size, so no text is shuffled and a conversation takes 40 bytes per turn.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lag,
    length,
    lit,
    ntile,
    octet_length,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import total
from shelfcast.llm.groups import deterministic_uniform
from shelfcast.llm.kernels.skeleton import (
    ENDING_DIGEST_SCHEMA,
    PARTIAL_NODE_SCHEMA,
    POSITION_COLUMNS,
    STEP_BYTES,
    SUM_COLUMNS,
    SkeletonTrie,
    digest_endings,
)
from shelfcast.llm.text import map_batches, text_or_empty
from shelfcast.operators.joins import shuffle_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize, materialize_with_cleanup

NODE_KEY = ("conv_id", "depth")

_SAMPLE_ROWS_PER_SHARD = 16


@dataclass(frozen=True)
class TrieSettings:
    """Partitioning settings. These do not affect the result.

    There is one shard per ``turns_per_shard`` turns, and at least one per shuffle partition. The broadcast holds fewer
    than ``max_shards`` splitters and at most ``max_skeleton_turns`` turns in total; the longest are dropped first.
    """

    turns_per_shard: int = 500_000
    max_shards: int = 1 << 16
    max_skeleton_turns: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of turn prefixes. Each node is keyed by its ``depth`` and the smallest ``conv_id`` with that prefix.

    ``nodes`` also has ``parent_conv_id``, the conversation count ``n_convs`` and ``n_children``. Two columns aggregate
    over the subtree, including the node itself: ``n_leaves``, and ``saved_tokens``, which sums each node's last turn
    size times ``n_convs - 1``. ``endings`` lists the conversations that end at a node as ascending ``end_ids``, with
    one row per shard that contains any.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame

    def with_last_turns(self) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` (null for the root). Shuffles the texts."""
        depth = (
            row_number()
            .over(Window.partitionBy("conv_id").orderBy("step"))
            .cast("long")
            .alias("depth")
        )
        return shuffle_join(
            self.nodes,
            self.turns.select("conv_id", depth, "role", "text"),
            NODE_KEY,
            "left",
        )

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of all their ``end_ids`` as comma-separated decimals.

        Hashing is order-dependent, so a node's sorted runs of IDs are streamed through one task, one run at a time.
        """
        runs = self.endings.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, get("end_ids", 0)
        )
        serialized = runs.withColumn(
            "end_ids", array_join(col("end_ids").cast("array<string>"), ",")
        )
        digests = map_batches(
            serialized,
            digest_endings,
            from_arrow_schema(ENDING_DIGEST_SCHEMA).simpleString(),
        )
        digest = coalesce("ends_sha256", sha2(lit(""), 256))
        return shuffle_join(self.nodes, digests, NODE_KEY, "left").withColumn(
            "ends_sha256", digest
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    settings: TrieSettings = TrieSettings(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build the trie of all conversations, rooted at the empty prefix. Turns are equal if role and full text match.

    ``size`` is a turn's token count and defaults to the UTF-8 byte length of its text. ``conversations`` may supply
    additional integer IDs; conversations without turns end at the root.

    A null role or text is treated as empty, and null turn numbers sort first. Rows with the same turn number,
    including duplicates, are separate turns, ordered by role and then by digest. Rows with a null ID are dropped.
    Other columns are ignored, and empty input produces no nodes.
    """
    conv_id = column_named(id_col).cast("long").alias("conv_id")
    role = text_or_empty(role_col)
    text = text_or_empty(text_col)
    digest = unhex(sha2(concat(octet_length(role), lit(":"), role, text), 256))
    size = (
        zeroifnull(octet_length(text) if size is None else size)
        .cast("long")
        .alias("size")
    )
    step = struct(
        column_named(turn_col).alias("turn"),
        role.alias("role"),
        digest.alias("digest"),
        size,
    )
    steps = turns.select(
        conv_id, step.alias("step"), role.alias("role"), text.alias("text")
    )

    combined = (
        steps
        if conversations is None
        else steps.unionByName(conversations.select(conv_id), True)
    )
    paths = (
        combined.where(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .withColumn(
            "path", unhex(array_join(transform("steps.digest", lambda x: F.hex(x)), ""))
        )
        .select("conv_id", "path", col("steps.size").alias("sizes"))
    )
    partial_nodes = materialize_with_cleanup(
        turns.sparkSession, lambda: _build_partial_nodes(materialize(paths), settings)
    )
    return PrefixTrie(*_merge_partial_nodes(partial_nodes), steps)


def _build_partial_nodes(paths: DataFrame, settings: TrieSettings) -> DataFrame:
    skeleton = SkeletonTrie(compute_shard_bounds(paths, settings))
    sharded = map_batches(
        paths,
        skeleton.with_shards,
        "conv_id long, path binary, sizes array<long>, shard int",
    )
    sorted_paths = sharded.repartitionById(
        len(skeleton.splitters) + 1, "shard"
    ).sortWithinPartitions("path", "conv_id")
    return map_batches(
        sorted_paths,
        skeleton.node_parts,
        from_arrow_schema(PARTIAL_NODE_SCHEMA).simpleString(),
    )


def compute_shard_bounds(
    paths: DataFrame, settings: TrieSettings
) -> list[tuple[bytes, int]]:
    """Return the (path, ID) boundaries that split a sample, weighted by turn count, into equal-sized ranges.

    Each path is truncated after the first turn that differs from the previous sampled path.
    """
    n_turns = F.size("sizes")
    total_turns = paths.agg(total(n_turns + 1)).first()[0]
    target_shards = max(
        math.ceil(total_turns / settings.turns_per_shard),
        get_shuffle_partitions(paths.sparkSession),
    )
    n_shards = min(target_shards, settings.max_shards)
    sample_probability = (n_turns + 1) * (
        _SAMPLE_ROWS_PER_SHARD * n_shards / max(total_turns, 1)
    )

    def differs_at(turn_no: Column) -> Column:
        current, previous = (
            substring(name, turn_no * STEP_BYTES + 1, STEP_BYTES)
            for name in ("path", "earlier_path")
        )
        return (current != previous) | (turn_no == n_turns)

    prefix_length = array_position(
        transform(sequence(lit(0), n_turns), differs_at), True
    ).cast("int")
    by_path = Window.orderBy("path", "conv_id")
    by_length = Window.orderBy(length("path"), xxhash64("path"))
    bounds = (
        paths.where(
            deterministic_uniform(settings.seed, "conv_id") < sample_probability
        )
        .withColumns(
            {
                "tile": ntile(n_shards).over(by_path),
                "earlier_path": lag("path").over(by_path),
            }
        )
        .withColumn("is_first", col("tile") > lag("tile").over(by_path))
        .where("is_first")
        .groupBy(substring("path", 1, prefix_length * STEP_BYTES).alias("path"))
        .agg(collect_list("conv_id").alias("conv_ids"))
        .withColumn("bytes_so_far", F.sum(length("path")).over(by_length))
        .where(col("bytes_so_far") <= settings.max_skeleton_turns * STEP_BYTES)
        .toArrow()
    )
    return [
        (row["path"], conv_id)
        for row in bounds.to_pylist()
        for conv_id in row["conv_ids"]
    ]


def _merge_partial_nodes(partial_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the merged nodes and endings. The skeleton is bounded in size, so it is broadcast to resolve node IDs."""
    in_skeleton = isnotnull("skeleton_no")
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    skeleton = materialize(
        partial_nodes.where(in_skeleton)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), *sums)
    )

    def resolve_conv_ids(rows: DataFrame, join_key: str, id_col: str) -> DataFrame:
        id_lookup = skeleton.select(
            col("skeleton_no").alias(join_key), col("conv_id").alias("smallest")
        )
        return rows.join(broadcast(id_lookup), join_key, "left").withColumn(
            id_col, coalesce("smallest", id_col)
        )

    nodes = partial_nodes.where(~in_skeleton).drop("end_ids").unionByName(skeleton)
    return (
        resolve_conv_ids(nodes, "parent_skeleton_no", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", *SUM_COLUMNS
        ),
        resolve_conv_ids(
            partial_nodes.where(F.size("end_ids") > 0), "skeleton_no", "conv_id"
        ).select(*NODE_KEY, "end_ids"),
    )
