"""Build connected components from candidate keys without enumerating all pairs in a group.

Similarity joins share two steps: find the index keys shared by multiple records, then compare the
records within each candidate group. Both stay exact when the input is heavily skewed to one group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    binary_rows,
    flatten,
    mark_duplicate_runs,
    lengths_to_offsets,
    row_sums,
    mark_run_starts,
)
from smeltery.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    map_partitions,
    rebatch_by_key,
)
from smeltery.llm.workspace import Workspace
from smeltery.operators.graphs import connected_components
from smeltery.operators.joins import lookup_join, union_by_name

_POSTINGS_PER_BUCKET = 1 << 20
_BRIDGE_ONE_IN = 8
_LINKS_SCHEMA = "node bigint, component bigint"

# Screening comparisons are cheap, so they are only skipped for groups that exceed the skew
# threshold by this factor.
_SCREENING_FACTOR = 8

# Returns a match mask for pairs of row indices. A Matcher builds a PairTest from payloads.
type PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
type Matcher = Callable[[pa.Array], PairTest]

# Splits rows of `group`, `node` and `payload` into smaller groups, keeping matching pairs together.
type Regrouping = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. These never affect recall.

    A large group is regrouped if its unlinked members fill more than `stray_blocks` blocks.
    """

    block_rows: int = 512
    block_bytes: int = 2 << 20
    links: int = 1 << 20
    stray_blocks: int = 4


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets, preserving sort order."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def group_by_shared_keys(
    df: DataFrame,
    get_postings: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_postings: int,
) -> DataFrame:
    """Return rows of `group` and `member`, such that members with a common key share a group.

    `get_postings` returns a chunk's hashed keys and members; `num_postings` estimates the total
    across chunks. Nearly all keys are unique, so they are shuffled as packed arrays. To avoid skew
    from hot keys, a chunk sends each key to its bucket only once, with its minimum member. For keys
    that also occur in other chunks, it gets back the global minimum, which becomes the group id.

    Near duplicates share most of their keys and would otherwise be compared once per key. Merging
    keys with the same minimum member into one group loses no candidate pairs and adds few.
    """

    def partition_chunk(chunk: pa.RecordBatch) -> Columns:
        return _partition_postings(*get_postings(chunk), num_buckets)

    num_buckets = (
        num_postings // _POSTINGS_PER_BUCKET
        + df.sparkSession.sparkContext.defaultParallelism
    )
    cell_schema = "origin bigint, keys binary, members binary"
    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_df = df.sortWithinPartitions(df.columns)
    bucketed = map_chunks(
        sorted_df, partition_chunk, f"{cell_schema}, bucket bigint, local boolean"
    )
    shared_postings = map_groups(bucketed.groupBy("bucket"), _answer, cell_schema)
    memberships = map_groups(
        shared_postings.groupBy("origin"),
        _assign_group_ids,
        "group bigint, member bigint",
    )
    return memberships.distinct()


def _sort_by_key(
    keys: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices and, in that order, a key-start mask and each key's minimum member."""
    order = np.argsort(keys)
    is_first = mark_run_starts(keys[order])
    min_members = np.minimum.reduceat(members[order], np.flatnonzero(is_first))
    return order, is_first, min_members[np.cumsum(is_first) - 1]


def _unpack_postings(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = flatten(cells["keys"].combine_chunks(), np.uint64)
    return keys, flatten(cells["members"].combine_chunks(), np.int64)[0], offsets


def _partition_postings(
    keys: np.ndarray, members: np.ndarray, num_buckets: int
) -> Columns:
    """Pack a chunk's keys by bucket, plus a `local` cell with all postings of its duplicate keys."""
    order, is_first, min_members = _sort_by_key(keys, members)
    distinct_keys = keys[order[is_first]]
    duplicate_indices = order[mark_duplicate_runs(is_first)]
    bucket_ids = hash_to_bucket(distinct_keys, num_buckets)
    origin = distinct_keys.view(np.int64).sum()
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    offsets = np.append(
        starts, [len(distinct_keys), len(distinct_keys) + len(duplicate_indices)]
    )
    return {
        "origin": np.full(len(starts) + 1, origin),
        "keys": binary_rows(
            np.concatenate([distinct_keys, keys[duplicate_indices]]), offsets
        ),
        "members": binary_rows(
            np.concatenate([min_members[is_first], members[duplicate_indices]]), offsets
        ),
        "bucket": np.append(bucket_ids[starts], origin % num_buckets),
        "local": np.arange(len(starts) + 1) == len(starts),
    }


def _answer(cells: pa.Table) -> Columns:
    """Return each posting with a shared key, paired with the posting of that key's minimum member."""
    keys, members, offsets = _unpack_postings(cells)
    order, is_first, min_members = _sort_by_key(keys, members)
    is_shared = np.repeat(cells["local"].to_numpy(), np.diff(offsets))
    is_shared[order[mark_duplicate_runs(is_first)]] = True
    pairs = np.column_stack([members, members])
    pairs[order, 1] = min_members
    offsets = 2 * lengths_to_offsets(row_sums(is_shared, offsets))
    return {
        "origin": cells["origin"].to_numpy(),
        "keys": binary_rows(np.repeat(keys[is_shared], 2), offsets),
        "members": binary_rows(pairs[is_shared].ravel(), offsets),
    }


def _assign_group_ids(cells: pa.Table) -> Columns:
    keys, members, _ = _unpack_postings(cells)
    order, _, min_members = _sort_by_key(keys, members)
    return _deduplicate_rows(pa.table({"group": min_members, "member": members[order]}))


def _deduplicate_rows(table: pa.Table) -> Columns:
    unique = table.group_by(table.column_names, use_threads=False).aggregate([])
    return {name: unique[name].to_numpy() for name in table.column_names}


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    space: Workspace,
    sizes: TaskLimits = TaskLimits(),
    regroup: Regrouping | None = None,
    screening: bool = False,
) -> DataFrame:
    """Given rows of `group`, `node` and `payload`, link the nodes of a group whose payloads match.

    Returns every linked `node` with its `component`, the minimum reachable node. Duplicate rows
    count once.

    A large group is first salted into blocks, with some members replicated to a second block to
    connect them. For near duplicates this finds almost all links in linear time. If a group still
    has multiple components, the members outside the largest one are compared against every block,
    so no link is missed. That step is quadratic in these unlinked members, so a group with many of
    them (e.g. from a common template) is first split by `regroup`. Groups that do not benefit from
    regrouping are distributed over tasks of bounded size.

    With `screening`, a stricter check is expected downstream, so components may be too large but
    never too small. A group with very many unlinked members is then returned as one component.
    """

    def regroup_with_components(skewed_members: DataFrame) -> DataFrame:
        regrouped = regroup(skewed_members.select("group", "node", "payload"))
        return _with_component(regrouped.withColumn("load", row_bytes), components)

    row_bytes = F.greatest(
        F.octet_length("payload"), F.lit(sizes.block_bytes // sizes.block_rows)
    )
    members = space.store(members.distinct().withColumn("load", row_bytes))
    block_counts = members.groupBy("group").agg(
        _num_blocks(F.sum("load"), sizes).alias("blocks")
    )
    large_groups, large_group_count = space.store_counted(
        block_counts.filter("blocks > 1")
    )

    tiles = _build_block_tiles(
        lookup_join(members, large_groups, ["group"], "left").fillna({"blocks": 1})
    )
    components, block_roots = _link_tiles(tiles, matcher, space, sizes)
    if large_group_count:
        large_groups, large_group_count = space.store_counted(
            _find_unresolved_groups(block_roots, components)
        )
    if large_group_count:
        unresolved = space.store(
            _with_component(
                lookup_join(members, large_groups, ["group"], "semi"), components
            )
        )
        if screening:
            speculative_links, link_count = space.store_counted(
                _build_speculative_links(unresolved, sizes)
            )
            if link_count:
                components = space.store(
                    _merge(
                        components,
                        _compute_components(
                            speculative_links, link_count, space, sizes
                        ),
                    )
                )
                unresolved = space.store(
                    _with_component(unresolved.drop("component"), components)
                )
        if regroup:
            unresolved = _split_skewed_groups(
                unresolved, regroup_with_components, space, sizes
            )
        merged, _ = _link_tiles(
            _build_unlinked_tiles(unresolved, sizes), matcher, space, sizes
        )
        components = space.store(_merge(components, merged))
    return components.union(
        components.select(F.col("component").alias("node"), "component").distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _merge(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel `components` using `merged`, which maps old to new component ids, and union the two."""
    joined = lookup_join(
        components, merged.toDF("component", "merged"), ["component"], "left"
    )
    return merged.union(joined.select("node", F.coalesce("merged", "component")))


def _build_speculative_links(members: DataFrame, sizes: TaskLimits) -> DataFrame:
    """In heavily skewed groups, link every component to the largest without comparing payloads."""
    exceeds_limit = F.col("stray_blocks") > _SCREENING_FACTOR * sizes.stray_blocks
    return (
        lookup_join(
            members,
            _compute_group_stats(members, sizes).filter(exceeds_limit),
            ["group"],
        )
        .filter("component != main")
        .selectExpr("component AS node", "main AS component")
        .distinct()
    )


def _find_unresolved_groups(block_roots: DataFrame, components: DataFrame) -> DataFrame:
    """Find groups that still have multiple components, scanning block roots, not all members."""
    is_unresolved = (F.min("component") < F.max("component")).alias("divided")
    return (
        _with_component(block_roots, components)
        .groupBy("group")
        .agg(is_unresolved)
        .filter("divided")
    )


def _num_blocks(num_bytes: Column, sizes: TaskLimits) -> Column:
    return F.ceil(num_bytes / sizes.block_bytes)


def _hash_salt(seed: str, num_salts: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group", "node"), num_salts)


def _build_block_tiles(members: DataFrame) -> DataFrame:
    primary_block = _hash_salt("home", "blocks")
    is_replicated = _hash_salt("bridge", F.lit(_BRIDGE_ONE_IN)) == 0
    replica_block = F.when(is_replicated, _hash_salt("away", "blocks")).otherwise(
        primary_block
    )
    salted = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary_block, replica_block)))
    )
    large_group_id = F.when(F.col("blocks") > 1, F.col("group")).alias("crowd")
    return salted.select(
        F.xxhash64("group", "block").alias("tile"), "node", "payload", large_group_id
    )


def _split_skewed_groups(
    members: DataFrame, regroup: Regrouping, space: Workspace, sizes: TaskLimits
) -> DataFrame:
    """Split groups with many unlinked members while each pass at least halves their tile count."""

    def find_skewed_groups(df: DataFrame) -> tuple[DataFrame, int]:
        stats = _compute_group_stats(df, sizes).filter(
            F.col("stray_blocks") > sizes.stray_blocks
        )
        tile_count = F.expr(
            "coalesce(sum(stray_blocks * (stray_blocks + main_blocks)), 0)"
        )
        return space.store_measured(stats, tile_count)

    unskewed_dfs = []
    skewed_groups, cost = find_skewed_groups(members)
    while cost:
        regrouped = regroup(
            space.store(lookup_join(members, skewed_groups, ["group"], "semi"))
        )
        regrouped = space.store(
            regrouped.withColumn("group", F.xxhash64(F.lit(len(unskewed_dfs)), "group"))
        )
        new_skewed_groups, new_cost = find_skewed_groups(regrouped)
        if 2 * new_cost > cost:
            break
        unskewed_dfs.append(lookup_join(members, skewed_groups, ["group"], "anti"))
        members = regrouped
        skewed_groups = new_skewed_groups
        cost = new_cost
    return union_by_name([*unskewed_dfs, members])


def _compute_group_stats(members: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Return each unresolved group's largest component, with block counts for it and the rest."""
    return (
        members.groupBy("group", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(F.struct("load", "component")).alias("main"),
            F.sum("load").alias("total"),
        )
        .filter("total > main.load")
        .select(
            "group",
            F.col("main.component").alias("main"),
            _num_blocks(F.col("main.load"), sizes).alias("main_blocks"),
            _num_blocks(F.col("total") - F.col("main.load"), sizes).alias(
                "stray_blocks"
            ),
        )
    )


def _build_unlinked_tiles(members: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Pair each unlinked block with every block in its group, using component ids as node ids."""
    unlinked_blocks = F.col("stray_blocks")
    in_main = F.col("component") == F.col("main")
    block = F.when(
        in_main, unlinked_blocks + _hash_salt("rest", "main_blocks")
    ).otherwise(_hash_salt("rest", unlinked_blocks))
    num_partners = F.when(in_main, unlinked_blocks).otherwise(
        unlinked_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup_join(members, _compute_group_stats(members, sizes), ["group"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(tile.alias("tile"), F.col("component").alias("node"), "payload")
        .withColumn("crowd", F.lit(None).cast("bigint"))
    )


def _link_tiles(
    tiles: DataFrame, matcher: Matcher, space: Workspace, sizes: TaskLimits
) -> tuple[DataFrame, DataFrame]:
    """Link matching rows within each tile and return the result of `_compute_components`.

    For tiles of large groups (non-null `crowd`), also return the `group` and one root `node` per
    component within the tile.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in rebatch_by_key(batches, "tile"):
            nodes, node_indices = np.unique(
                chunk["node"].to_numpy(), return_inverse=True
            )
            roots = _match_within_tiles(
                chunk["tile"].to_numpy(), node_indices, matcher(chunk["payload"])
            )
            links = _build_star_edges(nodes, roots)
            yield {**links, "crowd": pa.nulls(len(links["node"]))}
            row_roots = pa.table(
                {"crowd": chunk["crowd"], "root": nodes[roots[node_indices]]}
            )
            group_roots = _deduplicate_rows(row_roots.drop_null())
            yield {
                "node": group_roots["root"],
                "component": group_roots["root"],
                "crowd": group_roots["crowd"],
            }

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    results, link_count = space.store_measured(
        map_partitions(
            partitioned, link_partition, f"{_LINKS_SCHEMA}, crowd bigint"
        ).distinct(),
        F.count_if(F.isnull("crowd")),
    )
    components = _compute_components(
        results.filter("crowd IS NULL").drop("crowd"), link_count, space, sizes
    )
    return components, results.filter("crowd IS NOT NULL").selectExpr(
        "crowd AS group", "node"
    )


def _match_within_tiles(
    tile_ids: np.ndarray, node_indices: np.ndarray, match: PairTest
) -> np.ndarray:
    """Compare each tile's first row with the rows not yet connected to it, drop it, and repeat.

    `node_indices` maps rows to nodes. Returns the minimum node index in each node's component.
    """
    roots = np.arange(node_indices.max() + 1)
    rows = np.arange(len(tile_ids))
    while len(rows):
        is_first = mark_run_starts(tile_ids[rows])
        tile_indices = np.cumsum(is_first) - 1
        pivots = rows[is_first][tile_indices]
        unlinked = np.flatnonzero(
            roots[node_indices[pivots]] != roots[node_indices[rows]]
        )
        matched = match(pivots[unlinked], rows[unlinked])
        roots = _union(
            roots,
            node_indices[pivots[unlinked[matched]]],
            node_indices[rows[unlinked[matched]]],
        )
        is_unresolved = np.zeros(tile_indices[-1] + 1, bool)
        is_unresolved[tile_indices[unlinked[~matched]]] = True
        rows = rows[is_unresolved[tile_indices] & ~is_first]
    return roots


def _union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return the minimum member of every node's set."""
    while len(left):
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unlinked = roots[left] != roots[right]
        left, right = left[unlinked], right[unlinked]
    return roots


def _build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    is_child = roots != np.arange(len(nodes))
    return {"node": nodes[is_child], "component": nodes[roots[is_child]]}


def _compute_components(
    links: DataFrame, link_count: int, space: Workspace, sizes: TaskLimits
) -> DataFrame:
    """Return the `component` of every linked `node`, excluding each component's minimum node.

    Links are contracted in memory in partitions of bounded size. Components that span partitions
    are then resolved with joins.
    """

    def contract_edges(partition: pa.Table) -> Columns:
        endpoints = np.stack(
            [partition["node"].to_numpy(), partition["component"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        return _build_star_edges(nodes, _union(np.arange(len(nodes)), *node_indices))

    if not link_count:
        return links
    num_partitions = math.ceil(link_count / sizes.links)
    partitioned = links.withColumn(
        "part", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
    )
    star_edges = map_groups(partitioned.groupBy("part"), contract_edges, _LINKS_SCHEMA)
    return (
        space.store(star_edges)
        if num_partitions == 1
        else connected_components(star_edges)
    )
