"""A skeleton trie of shard boundaries, and a per-shard scan of sorted paths that computes all other trie nodes.

A path is the concatenation of a conversation's steps, where each step is the digest of one turn.
"""

import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa

from shelfcast.llm.kernels.batches import iter_sorted_groups

STEP_BYTES = 32

POSITION_COLUMNS = ("skeleton_no", "parent_skeleton_no", "depth", "parent_conv_id")
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys((*POSITION_COLUMNS, "conv_id", *SUM_COLUMNS), pa.int64())
    | {"end_ids": pa.list_(pa.int64())}
)
ENDING_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)

_ROOT = 0
_ROWS_PER_BATCH = 4096


@dataclass
class _PartialNode:
    """One shard's partial aggregate for a trie node.

    ``waiting`` buffers completed children until this node's minimum ``conv_id`` is known.
    """

    skeleton_no: int | None
    parent_skeleton_no: int | None
    depth: int
    step: bytes
    size: int
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    end_ids: array = field(default_factory=lambda: array("q"))
    waiting: list = field(default_factory=list)


class SkeletonTrie:
    """A trie of splitter paths. A splitter is the (path, conv_id) lower bound of a range-partitioned shard.

    The conversations under a node are contiguous in sort order. If they span multiple shards, their range contains
    a splitter, so the node is in this trie.
    """

    def __init__(self, splitters: Iterable[tuple[bytes, int]]):
        self.splitters = sorted(splitters)
        self._children: dict[tuple[int, bytes], int] = {}
        self._last_shards = {_ROOT: len(self.splitters)}
        for path, shard in {
            path: shard for shard, (path, _) in enumerate(self.splitters, start=1)
        }.items():
            node = _ROOT
            for step in _split_path(path):
                node = self._children.setdefault((node, step), len(self._children) + 1)
                self._last_shards[node] = shard

    def with_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [
                bisect_right(self.splitters, key)
                for key in _iter_tuples([batch], "path", "conv_id")
            ]
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    def node_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per node in each shard: a partial aggregate for skeleton nodes, a complete one otherwise."""
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            nodes = self._walk(
                shard, _iter_tuples(shard_batches, "path", "conv_id", "sizes")
            )
            yield from _to_record_batches(
                map(attrgetter(*PARTIAL_NODE_SCHEMA.names), nodes), PARTIAL_NODE_SCHEMA
            )

    def _walk(
        self, shard: int, conversations: Iterable[tuple[bytes, int, list[int]]]
    ) -> Iterator[_PartialNode]:
        """Scan sorted paths with a stack of the current path's nodes, finalizing each at the first path without it."""
        stack: list[_PartialNode] = []
        for path, conv_id, sizes in conversations:
            stack = stack or [_PartialNode(_ROOT, None, 0, b"", 0, conv_id)]
            for depth, (step, size) in enumerate(
                zip(_split_path(path), sizes, strict=True), start=1
            ):
                if depth >= len(stack) or stack[depth].step != step:
                    yield from self._close(stack, depth, shard)
                    parent_no = stack[-1].skeleton_no
                    stack.append(
                        _PartialNode(
                            self._children.get((parent_no, step)),
                            parent_no,
                            depth,
                            step,
                            size,
                            conv_id,
                        )
                    )
            end_node = stack[-1]
            end_node.n_convs += 1
            end_node.end_ids.append(conv_id)
        yield from self._close(stack, 0, shard)

    def _close(
        self, stack: list[_PartialNode], from_depth: int, shard: int
    ) -> Iterator[_PartialNode]:
        """Pop the nodes at ``from_depth`` and deeper, rolling their aggregates up into their parents.

        Once-per-node contributions, such as counting as a child or a leaf, come only from the last shard containing
        the node. Longer paths sort later, so that shard also sees a child if one exists. This keeps the partial
        aggregates additive across shards.
        """
        while len(stack) > from_depth:
            node = stack.pop()
            is_last_shard = self._last_shards.get(node.skeleton_no, shard) == shard
            node.saved_tokens += (node.n_convs - is_last_shard) * node.size
            node.n_leaves += is_last_shard and not node.n_children
            while node.waiting:
                child = node.waiting.pop()
                child.parent_conv_id = node.conv_id
                yield child

            if stack:
                parent = stack[-1]
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_children += is_last_shard
                parent.n_leaves += node.n_leaves
                parent.saved_tokens += node.saved_tokens
            if stack and node.parent_skeleton_no is None:
                stack[-1].waiting.append(node)
            else:
                yield node


def digest_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally compute each node's SHA-256 over its sorted ``end_ids`` chunks, joined with commas."""

    def iter_digests() -> Iterator[tuple[int, int, str]]:
        for node_key, chunks in groupby(
            _iter_tuples(batches, "conv_id", "depth", "end_ids"), itemgetter(0, 1)
        ):
            digest = hashlib.sha256()
            for chunk_index, (_, _, ids) in enumerate(chunks):
                digest.update(f",{ids}".encode() if chunk_index else ids.encode())
            yield *node_key, digest.hexdigest()

    return _to_record_batches(iter_digests(), ENDING_DIGEST_SCHEMA)


def _split_path(path: bytes) -> Iterator[bytes]:
    return (
        path[start : start + STEP_BYTES] for start in range(0, len(path), STEP_BYTES)
    )


def _iter_tuples(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns), strict=True)


def _to_record_batches(
    rows: Iterator[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)
