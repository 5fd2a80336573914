"""Iterative algorithms on a bipartite graph given as distinct (`group`, `member`) edges.

Members of a group are neighbours, but those pairs are never generated: values propagate from members to groups
and back, so each step costs at most one row per edge regardless of group size. Progress is checkpointed to the
shared scratch directory, so losing an executor only recomputes the steps since the last checkpoint.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import graph_blocks
from reelmart.operators.joins import skew_join
from reelmart.session import bounded_task_count, run_concurrently, task_count
from reelmart.storage.parquet import Snapshot, observe_count, partition_for_key
from reelmart.storage.scratch import materialize, write_scratch

# Number of PageRank iterations between score checkpoints.
STEPS_AT_ONCE = 4
# Approximate maximum neighbours or score contributions per row. Longer lists are split across rows.
LIST_LENGTH = 1_000
# Approximate maximum edges per PageRank block. Tasks unpack them into numeric arrays rather than rows.
BLOCK_EDGES = 4_000_000
# Maximum blocks per PageRank shard. A task holds its shard in packed form.
SHARD_BLOCKS = 6

# Pickle graph_blocks by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(graph_blocks)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each `member` with a `component` label that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each pass merges every member and group into its
    first neighbouring member under a new random order, which shrinks even a long path by a constant factor.
    """
    spark = memberships.sparkSession
    graph = write_scratch(memberships, "graph")
    parent_mappings = []
    while graph.row_count or not parent_mappings:
        # Order the first pass by id: low ids tend to be well connected, so they contract the most nodes.
        sort_key = (
            F.xxhash64(F.lit(str(len(parent_mappings))), "member")
            if parent_mappings
            else F.lit(0)
        )
        edges = graph.read(spark)
        group_parents = edges.groupBy("group").agg(
            F.min(F.struct(sort_key, "member")).alias("group_parent")
        )
        candidates = materialize(
            skew_join(edges, group_parents, "group")
            .select("member", "group_parent")
            .distinct(),
            "neighbours",
        )
        parents = candidates.groupBy("member").agg(
            F.min("group_parent")["member"].alias("parent")
        )
        parent_mappings.append(materialize(parents, "merges"))
        merged = skew_join(
            candidates.withColumn("group_parent", F.col("group_parent.member")),
            parent_mappings[-1],
            "member",
        )
        # If a member and its group have different parents, link those parents for the next pass.
        endpoints = F.explode(F.array("parent", "group_parent"))
        remaining_edges = merged.filter(
            F.col("parent") != F.col("group_parent")
        ).select("parent", endpoints)
        graph = write_scratch(
            remaining_edges.toDF("group", "member").distinct(), "graph"
        )

    # Resolve roots from the last (smallest) mapping back to the first, so each is read only once.
    roots, *earlier_mappings = reversed(parent_mappings)
    for parents in earlier_mappings:
        resolved = skew_join(parents, roots.toDF("parent", "root"), "parent", "left")
        roots = resolved.select("member", F.coalesce("root", "parent").alias("parent"))
    return roots.toDF("member", "component")


class _BipartiteSide:
    """One side of the graph (members or groups), with adjacency lists that are partitioned once and cached."""

    def __init__(
        self,
        graph: Snapshot,
        spark: SparkSession,
        node: str,
        neighbour: str,
        list_length: int,
    ):
        edges = graph.read(spark)
        num_partitions = task_count(spark, graph.row_count)
        counts = edges.groupBy(node).agg(F.count("*").alias("degree"))
        counts, get_hot_node_count = observe_count(
            counts,
            F.col("degree") > max(graph.row_count // num_partitions, list_length),
        )
        degrees = write_scratch(counts, "degrees")
        self.node, self.neighbour = node, neighbour
        self.degrees = degrees.read(spark)
        self.salts = F.ceil(F.col("degree") / list_length)
        # Partition by salt only if there are hot nodes. Otherwise all of a node's lists share one partition.
        self.keys = [node, "salt"] if get_hot_node_count() else [node]
        self.lists = (
            skew_join(edges, self.degrees, node)
            .withColumn("salt", F.pmod(F.xxhash64(neighbour), self.salts))
            .repartition(num_partitions, *self.keys)
            .groupBy(node, "salt")
            .agg(F.collect_list(neighbour).alias("neighbours"))
            .persist()
        )

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return the distinct neighbours of the distinct `nodes`, which are shuffled to their adjacency lists."""
        if "salt" in self.keys:
            nodes = nodes.join(self.degrees, self.node)
            nodes = nodes.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), self.salts - 1))
            )
        matched_lists = self.lists.join(nodes.hint("shuffle_hash"), self.keys)
        return matched_lists.select(
            F.explode("neighbours").alias(self.neighbour)
        ).distinct()


@contextmanager
def _persist_both_sides(
    memberships: DataFrame, list_length: int
) -> Iterator[tuple[_BipartiteSide, _BipartiteSide]]:
    spark = memberships.sparkSession
    build_side = partial(
        _BipartiteSide,
        write_scratch(memberships, "graph"),
        spark,
        list_length=list_length,
    )
    builders = {
        "members": partial(build_side, "member", "group"),
        "groups": partial(build_side, "group", "member"),
    }
    members, groups = run_concurrently(spark, builders).values()
    try:
        yield members, groups
    finally:
        members.lists.unpersist()
        groups.lists.unpersist()


def shortest_distances(
    memberships: DataFrame, sources: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return each `member` with its shortest distance from `sources` in shared groups, or null if unreachable.

    Uses breadth-first search. The graph is stored once; each hop shuffles its frontier and writes the next one.
    """
    spark = memberships.sparkSession
    layers: list[Snapshot] = []
    with _persist_both_sides(memberships, list_length) as (members, groups):
        frontier = sources.select("member").distinct()
        while not layers or layers[-1].row_count:
            layers.append(
                write_scratch(
                    frontier.withColumn("distance", F.lit(len(layers)).cast("long")),
                    "frontier",
                )
            )
            neighbours = groups.neighbours(members.neighbours(layers[-1].read(spark)))
            # The graph is undirected, so any visited neighbour is in one of the last two layers.
            frontier = neighbours.join(
                reduce(Snapshot.plus, layers[-2:]).read(spark), "member", "left_anti"
            )
    return members.degrees.select("member").join(
        reduce(Snapshot.plus, layers).read(spark), "member", "left"
    )


def _plan_shard_layout(spark: SparkSession, edges: int) -> tuple[int, int]:
    """Return the number of shards per side and of blocks per shard.

    Fewer shards shuffle fewer values per edge, so larger graphs get more blocks per shard first. Uses the fewest
    shards that keep all cores busy, each fit in a task, and keep the tile between two shards within the block size.
    """
    num_blocks = max(math.ceil(edges / BLOCK_EDGES), 1)
    parallelism = min(task_count(spark, edges), spark.sparkContext.defaultParallelism)
    num_shards = max(
        parallelism,
        math.ceil(num_blocks / SHARD_BLOCKS),
        math.ceil(math.sqrt(num_blocks)),
    )
    return num_shards, math.ceil(num_blocks / num_shards)


def _write_blocks(
    graph: Snapshot, spark: SparkSession, count: int, depth: int
) -> Snapshot:
    """Write the graph as `count` member shards, numbered from 0, followed by `count` group shards."""
    edges = graph.read(spark)
    member_block = partition_for_key("member", count * depth).cast("int")
    group_block = partition_for_key("group", count * depth).cast("int")
    tile = F.floor(member_block / depth) * count + F.floor(group_block / depth)
    blocks = (
        edges.withColumn("tile", tile.cast("int"))
        .repartitionById(
            min(count**2, bounded_task_count(spark, graph.row_count)), F.col("tile")
        )
        .withColumns(
            {"member_block": member_block, "group_block": group_block + count * depth}
        )
        .groupBy("tile")
        .applyInArrow(
            lambda rows: graph_blocks.build_tile_links(rows, depth), graph_blocks.LINKS
        )
        .repartitionById(2 * count, F.col("shard"))
        .groupBy("shard")
        .applyInArrow(
            lambda rows: graph_blocks.assemble_blocks(rows, depth),
            graph_blocks.BLOCKS.format(**dict(edges.dtypes)),
        )
    )
    return write_scratch(blocks, "blocks")


def pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float = 0.85,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each `member` with its `degree` and PageRank `score`. Member and group scores together sum to 1.

    The graph is bipartite, so messages only pass between members and groups. The final member scores therefore
    depend on one side per iteration, and the other half of the work is skipped. Edges stay cached in their shards.
    Each iteration shuffles only numeric arrays: at most one value per edge, and one per shard for a hot node.
    """
    spark = memberships.sparkSession
    graph = write_scratch(memberships, "graph")
    num_shards, blocks_per_shard = _plan_shard_layout(spark, graph.row_count)
    blocks = _write_blocks(graph, spark, num_shards, blocks_per_shard)
    num_nodes = blocks.read(spark).agg(F.sum(F.size("degree"))).first()[0] or 1

    def send_messages(shard, scores):
        return graph_blocks.send(shard, scores, list_length)

    def update_scores(shard, messages):
        return graph_blocks.aggregate_messages(
            shard, messages, (1 - damping) / num_nodes, damping
        )

    def update_and_send(shard, messages):
        return send_messages(shard, update_scores(shard, messages))

    def partition_by_shard(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_shards, F.col("shard"))

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_shards * blocks_per_shard, F.col("block"))

    def cogroup_by_shard(side: DataFrame, df: DataFrame):
        return side.groupBy("shard").cogroup(partition_by_shard(df).groupBy("shard"))

    is_member_shard = F.col("shard") < num_shards
    is_initial_sender = ~is_member_shard if iterations % 2 else is_member_shard
    uniform_scores = F.array_repeat(F.lit(1 / num_nodes), F.size("degree"))
    scores = (
        blocks.read(spark)
        .filter(is_initial_sender)
        .select("shard", "block", uniform_scores.alias("score"))
    )
    sender, receiver = (
        partition_by_shard(
            blocks.read(spark).filter(side_filter).drop("member")
        ).persist()
        for side_filter in (is_initial_sender, ~is_initial_sender)
    )
    try:
        for iteration in range(0, iterations, STEPS_AT_ONCE):
            messages = cogroup_by_shard(sender, scores).applyInArrow(
                send_messages, graph_blocks.PARCELS
            )
            for _ in range(min(STEPS_AT_ONCE, iterations - iteration) - 1):
                messages = cogroup_by_shard(receiver, messages).applyInArrow(
                    update_and_send, graph_blocks.PARCELS
                )
                sender, receiver = receiver, sender
            scores = materialize(
                cogroup_by_shard(receiver, messages).applyInArrow(
                    update_scores, graph_blocks.SCORES
                ),
                "scores",
            )
            sender, receiver = receiver, sender
    finally:
        sender.unpersist()
        receiver.unpersist()
    scored = partition_by_block(blocks.read(spark).filter(is_member_shard)).join(
        partition_by_block(scores), "block"
    )
    return scored.select(F.inline(F.arrays_zip("member", "degree", "score")))
