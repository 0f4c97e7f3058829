"""A naive pure-Python reference implementation of the prefix trie."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence


def reference_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) per node."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in conv_ids_by_node:
        if node:
            children[node[:-1]].append(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return [
        (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtrees[node]),
            sum(
                (len(conv_ids_by_node[descendant]) - 1)
                * len(descendant[-1][1].encode())
                for descendant in subtrees[node]
                if descendant
            ),
            hashlib.sha256(
                ",".join(
                    str(i) for i in conv_ids if len(conversations[i]) == len(node)
                ).encode()
            ).hexdigest(),
        )
        for node, conv_ids in conv_ids_by_node.items()
    ]
