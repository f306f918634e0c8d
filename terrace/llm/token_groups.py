"""Exact Jaccard similarity self-join using a token-group matrix, based on LES3 (Li et al., 2021).

Two sets are linked if their similarity meets the threshold. Similar sets are partitioned into
groups of bounded size. Each group stores the union of its tokens and a membership bitmap per token.
A query's overlap with the union is an upper bound on its overlap with any member, so a group is
verified only against queries for which that bound is high enough.

The matrix is sparse and its full product is never computed. With tokens sorted by ascending
frequency, two linked sets must share a prefix token, so only groups that do become candidate pairs
(prefix filtering). Verifying a group takes one matrix product within a task, and returns link
counts and a spanning forest instead of pairs.

The position of two sets' first common token bounds their overlap, and therefore their sizes
(positional filtering; Xiao et al., 2008). Pages that share a template but little else are never
compared.

A large cluster of near-duplicates spans many groups, which would all be compared pairwise. When
only connected components are needed, its groups are first compared along a tree, and those that
end up connected are not compared again.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import (
    run_start_mask,
    offsets_to_row_indices,
    from_list_array,
    concat_ranges,
)
from terrace.llm.rows import map_rows
from terrace.operators.components import connected_components
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize
from terrace.session import shuffle_partitions

GROUP_TOKENS = 2**18

# Fixed overhead per member, in tokens. This also bounds the number of members in a group.
_MEMBER_TOKENS = 128
_TOKEN_BATCH_SIZE = 2048
# A label that spans at least this many groups is treated as a large cluster.
_LARGE_CLUSTER_GROUPS = 8
_MEMBERS_SCHEMA = "array<struct<node: bigint, size: bigint, copies: bigint>>"
_ENTRIES_SCHEMA = (
    "array<struct<token: bigint, smallest: bigint, largest_partner: bigint>>"
)


def min_overlap[T: (np.ndarray, Column)](sizes: T, threshold: Fraction) -> T:
    """Return the minimum token overlap that a set of each size needs to meet the threshold."""
    scaled = sizes * threshold.numerator + (threshold.denominator - 1)
    if isinstance(scaled, np.ndarray):
        return scaled // threshold.denominator
    return F.floor(scaled / threshold.denominator)


def link_sets(
    sets: DataFrame, threshold: Fraction, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Summarise all links between `sets` (a unique `node`, distinct `tokens`, and `copies`).

    In each output row, `node` is connected to `root`, and `links` is the total `copies` of the sets
    it is linked to. A node has one row per group it is linked to; unlinked nodes are omitted.
    """
    groups = _build_groups(_build_members(sets, threshold), threshold, group_tokens)
    return _open_groups(groups, _find_candidate_group_pairs(groups), threshold)


def connect_sets(
    sets: DataFrame, threshold: Fraction, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as `link_sets`.

    The cost is linear in the size of a near-duplicate cluster.
    """
    members = _build_members(sets, threshold)
    groups = _build_groups(members, threshold, group_tokens)
    large_clusters = groups.where(
        (F.col("parts") >= _LARGE_CLUSTER_GROUPS) & F.exists("entries", _is_anchor)
    )
    if large_clusters.isEmpty():
        return _open_groups(
            groups, _find_candidate_group_pairs(groups), threshold
        ).drop("links")
    self_and_parent = F.array("group", F.xxhash64("label", F.shiftright("part", 1)))
    tree_pairs = large_clusters.select(
        F.explode(self_and_parent).alias("asking"), "group"
    ).distinct()
    forest = _open_groups(large_clusters, tree_pairs, threshold)
    non_roots = connected_components(forest, "node", "root")
    components = non_roots.union(non_roots.select("component", "component").distinct())
    relabelled = members.join(
        components, F.col("member.node") == F.col("node"), "left"
    ).withColumns(
        {
            "label": F.coalesce("component", "label"),
            "connected": F.isnotnull("component"),
        }
    )
    groups = _build_groups(materialize(relabelled), threshold, group_tokens)
    return (
        _open_groups(groups, _find_candidate_group_pairs(groups), threshold)
        .drop("links")
        .union(non_roots)
    )


def _find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the (`asking`, `group`) pairs that have compatible entries and aren't yet connected."""
    component = (
        F.when(F.col("connected"), F.col("label"))
        .otherwise(F.col("group"))
        .alias("family")
    )
    entry, query_entry = F.col("entry"), F.col("own")
    entries = groups.select("group", component, F.explode("entries").alias("entry"))
    entries = entries.withColumn("token", entry["token"])
    anchors = entries.where(_is_anchor(entry))
    cross_pairs = (
        entries.toDF("asking", "own_family", "own", "token")
        .join(anchors.select("token", "family").distinct(), "token")
        .where("own_family != family")
        # Two anchors match in both directions, so keep only one.
        .where(~_is_anchor(query_entry) | (F.col("own_family") < F.col("family")))
        .join(anchors, ["token", "family"])
        .where(
            _passes_size_filter(query_entry, entry)
            & _passes_size_filter(entry, query_entry)
        )
        .select(F.least("asking", "group"), F.greatest("asking", "group"))
    )
    self_join_groups = groups.where(
        ~F.col("connected") & F.exists("entries", _is_anchor)
    )
    return (
        cross_pairs.toDF("asking", "group")
        .distinct()
        .union(self_join_groups.select("group", "group"))
    )


def _passes_size_filter(entry: Column, other: Column) -> Column:
    """Check whether the smallest set indexed by `other` is within the size limit of `entry`."""
    return other["smallest"] <= entry["largest_partner"]


def _is_anchor(entry: Column) -> Column:
    """Check whether an entry passes its own size filter.

    This holds for the smaller of two linked sets: its limit allows the larger size, so also its own.
    """
    return _passes_size_filter(entry, entry)


def _open_groups(
    groups: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each group pair in `meetings`, prune queries by their overlap bound and verify the rest."""
    query_groups = groups.select(
        F.col("group").alias("asking"),
        F.struct("members", "tokens", "bitmaps").alias("askers"),
    )
    pairs = meetings.join(groups.select("group", "tokens"), "group").join(
        query_groups, "asking"
    )
    candidates = map_rows(
        pairs.select("asking", "askers", "group", "tokens"),
        lambda *row: _filter_candidate_queries(*row, threshold),
        f"asking bigint, group bigint, queries {_MEMBERS_SCHEMA}, common array<bigint>, asked binary",
    )
    with_bitmaps = candidates.join(
        groups.select("group", "members", "bitmaps"), "group"
    )
    # Bitmaps are small but expensive to process, so repartition regardless of data size.
    repartitioned = with_bitmaps.repartition(
        shuffle_partitions(groups.sparkSession), "asking", "group"
    )
    summaries = map_rows(
        repartitioned.select("queries", "common", "asked", "members", "bitmaps"),
        lambda *row: _verify_candidates(*row, threshold),
        "node array<bigint>, root array<bigint>, links array<bigint>",
    )
    return materialize(
        summaries.select(F.inline(F.arrays_zip("node", "root", "links")))
    )


def _build_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set that may have a link, with its `label` and shared `tokens`, rarest first."""
    postings = sets.select("node", F.explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().where("count > 1")
    candidate_sets = (
        postings.join(prepare_skew_join(shared_tokens, "token"), "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
        .join(
            sets.select(
                "node", F.size("tokens").cast("bigint").alias("size"), "copies"
            ),
            "node",
        )
        .where(F.size("shared") >= min_overlap(F.col("size"), threshold))
        .withColumn("usual", F.expr("shared[int(size(shared) / 2)].count"))
    )
    # Near-duplicates have the same minimum token once rare edits and common boilerplate are excluded.
    mid_frequency_tokens = F.filter(
        "shared",
        lambda entry: entry["count"].between(F.col("usual") / 2, F.col("usual") * 2),
    )
    members = candidate_sets.select(
        F.struct("node", "size", "copies").alias("member"),
        F.col("shared.token").alias("tokens"),
        F.array_min(mid_frequency_tokens["token"]).alias("label"),
        F.lit(False).alias("connected"),
    )
    return materialize(members)


def _split_into_parts(members: DataFrame, group_tokens: int) -> DataFrame:
    """Hash-partition each label's sets into enough `parts` for the `group_tokens` budget."""
    weight = F.sum(F.size("tokens") + _MEMBER_TOKENS)
    part_counts = members.groupBy("label").agg(
        F.ceil(weight / group_tokens).alias("parts")
    )
    with_part_counts = members.join(prepare_skew_join(part_counts, "label"), "label")
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("member.node"), F.col("parts"))
    )


def _build_groups(
    members: DataFrame, threshold: Fraction, group_tokens: int
) -> DataFrame:
    """Build one row per (label, part): `members`, their `tokens` union, `bitmaps` and `entries`."""
    # Grouping by label would let Spark reuse the join's partitioning and keep its parts in one task.
    parts = _split_into_parts(members, group_tokens).groupBy(
        F.xxhash64("label", "part").alias("group")
    )
    aggregated = parts.agg(
        F.collect_list(F.struct("member", "tokens")).alias("sets"),
        F.any_value(F.struct("label", "connected", "parts", "part")).alias("place"),
    )
    packed = map_rows(
        aggregated.select("sets.tokens", "sets.member", "group", "place.*"),
        lambda *row: _pack_group(threshold, *row),
        f"tokens array<bigint>, bitmaps binary, members {_MEMBERS_SCHEMA}, entries {_ENTRIES_SCHEMA}, "
        "group bigint, label bigint, connected boolean, parts bigint, part bigint",
    )
    return materialize(packed)


def _pack_group(
    threshold: Fraction,
    token_lists: pa.Scalar,
    members: pa.Scalar,
    *metadata: pa.Scalar,
) -> Iterator[tuple]:
    tokens, offsets = from_list_array(token_lists.values)
    union, token_idx = np.unique(tokens, return_inverse=True)
    member_idx = offsets_to_row_indices(offsets)
    bitmaps = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
    np.add.at(bitmaps, (token_idx, member_idx >> 3), np.uint8(0x80 >> (member_idx & 7)))
    entries = _build_prefix_entries(
        tokens, offsets, members.values.field("size").to_numpy(), threshold
    )
    yield union, bitmaps.tobytes(), members.values, entries, *(
        value.as_py() for value in metadata
    )


def _build_prefix_entries(
    tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Build an entry for each `token` that can be the rarest one a member shares with a linked set.

    `smallest` is the minimum size of those members. Only tokens from that position onward can be
    shared, which rules out any set larger than `largest_partner`.
    """
    prefix_lengths = np.diff(offsets) - min_overlap(sizes, threshold) + 1
    positions = concat_ranges(offsets[:-1], prefix_lengths)
    size = np.repeat(sizes, prefix_lengths)
    max_overlap = np.repeat(offsets[1:], prefix_lengths) - positions
    size_limit = (
        max_overlap * threshold.denominator // threshold.numerator + max_overlap - size
    )
    order = np.argsort(tokens[positions])
    token = tokens[positions[order]]
    size = size[order]
    size_limit = size_limit[order]
    run_starts = np.flatnonzero(run_start_mask(token))
    return pa.StructArray.from_arrays(
        [
            token[run_starts],
            np.minimum.reduceat(size, run_starts),
            np.maximum.reduceat(size_limit, run_starts),
        ],
        ["token", "smallest", "largest_partner"],
    )


def _filter_candidate_queries(
    query_group_id: pa.Scalar,
    query_group: pa.Scalar,
    group_id: pa.Scalar,
    union: pa.Scalar,
    threshold: Fraction,
) -> Iterator[tuple]:
    """Keep the query members that overlap the target group's token union enough to have a link."""
    members = query_group["members"].values
    _, query_token_idx, target_token_idx = np.intersect1d(
        query_group["tokens"].values.to_numpy(),
        union.values.to_numpy(),
        True,
        return_indices=True,
    )
    bitmaps = _decode_bitmaps(query_group["bitmaps"], len(members))[query_token_idx]
    overlap = sum(
        batch.sum(axis=0, dtype=np.int64)
        for batch in _unpack_bitmaps(bitmaps, len(members))
    )
    is_candidate = overlap >= min_overlap(members.field("size").to_numpy(), threshold)
    if is_candidate.any():
        batches = _unpack_bitmaps(bitmaps, len(members))
        packed = b"".join(
            np.packbits(batch[:, is_candidate], axis=1).tobytes() for batch in batches
        )
        yield query_group_id.as_py(), group_id.as_py(), members.filter(
            is_candidate
        ), target_token_idx, packed


def _verify_candidates(
    queries: pa.Scalar,
    token_idx: pa.Scalar,
    query_bitmaps: pa.Scalar,
    members: pa.Scalar,
    bitmaps: pa.Scalar,
    threshold: Fraction,
) -> Iterator[tuple]:
    """Check the exact Jaccard similarity of each query to each member, and summarise the links."""
    query_nodes, query_sizes, query_copies = (
        field.to_numpy() for field in queries.values.flatten()
    )
    nodes, sizes, copies = (field.to_numpy() for field in members.values.flatten())
    overlap = np.zeros((len(queries), len(members)), np.int64)
    for left, right in zip(
        _unpack_bitmaps(_decode_bitmaps(query_bitmaps, len(queries)), len(queries)),
        _unpack_bitmaps(
            _decode_bitmaps(bitmaps, len(members))[token_idx.values.to_numpy()],
            len(members),
        ),
    ):
        overlap += (left.T.astype(np.float32) @ right.astype(np.float32)).astype(
            np.int32
        )
    union = query_sizes[:, None] + sizes - overlap
    linked = overlap * threshold.denominator >= union * threshold.numerator
    if query_nodes[0] in nodes:
        # Comparing a group with itself finds each link in both directions, so keep only one.
        linked &= query_nodes[:, None] < nodes
    all_nodes = np.concatenate([query_nodes, nodes])
    link_counts = np.concatenate([linked @ copies, query_copies @ linked])
    query_idx, member_idx = np.nonzero(linked)
    roots = all_nodes[
        _find_component_roots(query_idx, member_idx + len(queries), len(all_nodes))
    ]
    yield all_nodes[link_counts > 0], roots[link_counts > 0], link_counts[
        link_counts > 0
    ]


def _decode_bitmaps(packed: pa.Scalar, num_members: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint8).reshape(
        -1, (num_members + 7) // 8
    )


def _unpack_bitmaps(bitmaps: np.ndarray, num_members: int) -> Iterator[np.ndarray]:
    for start in range(0, len(bitmaps), _TOKEN_BATCH_SIZE):
        yield np.unpackbits(
            bitmaps[start : start + _TOKEN_BATCH_SIZE], axis=1, count=num_members
        )


def _find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Map each of `size` nodes to its component's lowest node, by hooking and pointer jumping."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
