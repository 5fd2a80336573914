"""Per-task operations on a bipartite graph whose member and group nodes are hash-partitioned into blocks.

Each task processes a shard: a few consecutive blocks that are decoded one at a time but send their messages together.

The edges between a member shard and a group shard form a tile. Within a tile, each edge is assigned to its
higher-degree endpoint, and all edges assigned to one endpoint share a slot. A slot needs only one value per direction:
that endpoint's score contribution outbound, and the sum of its neighbours' contributions inbound. Both shards know the
slot order, so messages carry no node ids.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# `nodes` lists the node indices of each slot. `opens` is a bitmap over those entries, set where a slot starts.
LINKS = "shard int, partner int, member array<binary>, group array<binary>, edges binary, opens binary, nodes binary"
BLOCKS = (
    "shard int, block int, member array<{member}>, degree array<long>, partners array<int>, bounds array<long>,"
    " opens binary, nodes binary"
)
SCORES = "shard int, block int, score array<double>"
PARCELS = "shard int, sender int, start int, shares binary"

_SIDES = ("member", "group")


def _pack(values: np.ndarray, kind: type = np.int32) -> bytes:
    """Serialize values with byte stream split encoding, which groups the similar high bytes so they compress well."""
    return (
        values.astype(kind)
        .view(np.uint8)
        .reshape(-1, np.dtype(kind).itemsize)
        .T.tobytes()
    )


def _pack_in_place(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive `bounds` into a binary cell. Overwrites `values` to avoid a copy."""
    for start, end in pairwise(bounds):
        values[start:end].view(np.uint8)[:] = np.frombuffer(
            _pack(values[start:end], values.dtype.type), np.uint8
        )
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack(cell: pa.Scalar, kind: type = np.int32) -> np.ndarray:
    byte_planes = np.frombuffer(cell.as_buffer(), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(kind)


def _unpack_bits(cell: pa.Scalar, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(cell.as_buffer(), np.uint8), count=count).view(
        bool
    )


def _pack_ids(ids: pa.Array) -> bytes:
    """Serialize sorted ids as a compressed Parquet column, which is several times smaller to shuffle than an array."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"id": ids}),
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack_ids(cell: pa.Scalar) -> pa.Array:
    return (
        pq.ParquetFile(cell.as_buffer()).read(use_threads=False)["id"].combine_chunks()
    )


def _concatenate(parts: Iterable[np.ndarray], length: int, kind: type) -> np.ndarray:
    """Concatenate arrays of a known total `length`, holding only one input array in memory at a time."""
    result, offset = np.empty(length, kind), 0
    for part in parts:
        result[offset : offset + len(part)] = part
        offset += len(part)
    return result[:offset]


def _get_sorted_cells(
    table: pa.Table, column: str, keys: tuple[str, ...] = ("block",)
) -> list[pa.Scalar]:
    """Return a column's cells ordered by `keys`, avoiding the copy that sorting the table would make."""
    cells = table[column]
    order = pc.sort_indices(table, [(key, "ascending") for key in keys])
    return [cells[index] for index in order.to_pylist()]


def _concat_sorted_cells(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate(
        [cell.values.to_numpy() for cell in _get_sorted_cells(table, column)]
    )


def _factorize_ids(
    tile: pa.Table, side: str, num_blocks: int
) -> tuple[list[pa.Array], np.ndarray]:
    """Return the distinct ids per block for one side of a tile, and each edge endpoint's index into those ids."""
    encoded = tile[side].combine_chunks().dictionary_encode("encode")
    codes = encoded.indices.to_numpy()
    block_indices = np.empty(len(encoded.dictionary), np.int32)
    block_indices[codes] = tile[f"{side}_block"].to_numpy() % num_blocks
    # Sort the ids so that slot numbering is deterministic across task retries.
    id_order = pc.sort_indices(encoded.dictionary).to_numpy()
    order = id_order[np.argsort(block_indices[id_order], kind="stable")]
    ids = encoded.dictionary.take(order)
    bounds = np.searchsorted(block_indices[order], range(num_blocks + 1))
    code_to_index = np.empty(len(order), np.int64)
    code_to_index[order] = np.arange(len(order))
    return [ids[start:end] for start, end in pairwise(bounds)], code_to_index[codes]


def build_tile_links(tile: pa.Table, num_blocks: int) -> pa.Table:
    """Build a tile's `LINKS` rows, one for its members and one for its groups. Each shard has `num_blocks` blocks."""
    ids, endpoints = zip(*(_factorize_ids(tile, side, num_blocks) for side in _SIDES))
    members, groups = endpoints
    degrees = [np.bincount(indices) for indices in endpoints]
    slot_keys = np.where(
        degrees[0][members] >= degrees[1][groups], members, len(degrees[0]) + groups
    )
    sorted_pairs = (np.sort(slot_keys << 32 | indices) for indices in endpoints)
    distinct_pairs = [pairs[np.diff(pairs, prepend=-1) > 0] for pairs in sorted_pairs]
    shards = pa.array(
        [tile[f"{side}_block"][0].as_py() // num_blocks for side in _SIDES], pa.int32()
    )
    packed_ids = [[_pack_ids(block) for block in blocks] for blocks in ids]
    empty_ids = [[_pack_ids(blocks[0][:0])] * num_blocks for blocks in ids]
    return pa.table(
        {
            "shard": shards,
            "partner": shards[::-1],
            "member": [packed_ids[0], empty_ids[0]],
            "group": [empty_ids[1], packed_ids[1]],
            "edges": [_pack(counts) for counts in degrees],
            "opens": [
                np.packbits(np.diff(pairs >> 32, prepend=-1) > 0).tobytes()
                for pairs in distinct_pairs
            ],
            "nodes": [_pack(pairs & 0xFFFFFFFF) for pairs in distinct_pairs],
        }
    )


def _merge_ids(
    links: pa.Table, num_blocks: int
) -> tuple[list[pa.Array], list[int], list[list[np.ndarray]]]:
    """Return a shard's member ids per block, its block boundaries, and the shard-level indices of each link's ids."""
    cells = [_get_sorted_cells(links, side, ("partner",)) for side in _SIDES]
    member_ids = []
    bounds = [0]
    index_maps = [[] for _ in range(len(links))]
    for block in range(num_blocks):
        ids = [[_unpack_ids(cell[block]) for cell in side] for side in cells]
        members, groups = (
            pa.concat_arrays(side).dictionary_encode("encode") for side in ids
        )
        nodes, link_ids = (members, ids[0]) if len(members) else (groups, ids[1])
        for index_map, codes in zip(
            index_maps,
            np.split(nodes.indices.to_numpy(), np.cumsum([*map(len, link_ids)])),
        ):
            index_map.append(codes + bounds[-1])
        member_ids.append(members.dictionary)
        bounds.append(bounds[-1] + len(nodes.dictionary))
    return member_ids, bounds, index_maps


def assemble_blocks(links: pa.Table, num_blocks: int) -> pa.Table:
    """Build `BLOCKS` rows from one shard's links. Each holds its own nodes and an equal part of the shard's edges.

    Consecutive `bounds` delimit the slots of each partner shard.
    """
    members, block_bounds, index_maps = _merge_ids(links, num_blocks)
    # Release the hash table memory retained by Arrow's pool, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    edges, bitmaps, node_cells = (
        _get_sorted_cells(links, name, ("partner",))
        for name in ("edges", "opens", "nodes")
    )
    degrees = np.zeros(block_bounds[-1], np.int64)
    for index_map, counts in zip(index_maps, edges):
        degrees[np.concatenate(index_map)] += _unpack(counts)
    sizes = [
        len(cell.as_buffer()) // np.dtype(np.int32).itemsize for cell in node_cells
    ]
    remapped_nodes = (
        np.concatenate(index_maps.pop(0))[_unpack(cell)] for cell in node_cells
    )
    nodes = _concatenate(remapped_nodes, sum(sizes), np.int32)
    is_slot_start = _concatenate(map(_unpack_bits, bitmaps, sizes), sum(sizes), bool)
    slot_bounds = np.cumsum(
        [
            0,
            *map(
                np.count_nonzero,
                np.split(is_slot_start, np.cumsum(sizes[:-1], dtype=int)),
            ),
        ]
    )
    chunk_bounds = np.arange(num_blocks + 1) * len(nodes) // num_blocks
    return pa.table(
        {
            "shard": pa.repeat(links["shard"][0], num_blocks),
            "block": pa.array(
                np.arange(num_blocks) + links["shard"][0].as_py() * num_blocks,
                pa.int32(),
            ),
            "member": pa.chunked_array(
                [pa.ListArray.from_arrays([0, len(ids)], ids) for ids in members]
            ),
            "degree": pa.ListArray.from_arrays(block_bounds, degrees),
            "partners": [links["partner"].sort().to_numpy()] * num_blocks,
            "bounds": [slot_bounds] * num_blocks,
            "opens": [
                np.packbits(is_slot_start[start:end]).tobytes()
                for start, end in pairwise(chunk_bounds)
            ],
            "nodes": _pack_in_place(nodes, chunk_bounds),
        }
    )


def _iter_slot_node_indices(shard: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of a shard's slot indices and node indices, one block at a time."""
    last_slot = -1
    for bitmap, node_cell in zip(
        _get_sorted_cells(shard, "opens"), _get_sorted_cells(shard, "nodes")
    ):
        if len(nodes := _unpack(node_cell)):
            slots = (
                np.cumsum(_unpack_bits(bitmap, len(nodes)), dtype=np.int32) + last_slot
            )
            last_slot = slots[-1]
            yield slots, nodes


def send(shard: pa.Table, scores: pa.Table, list_length: int) -> pa.Table:
    """Build the messages (`PARCELS`) carrying a shard's score contributions, with at most `list_length` slots each."""
    contributions = _concat_sorted_cells(scores, "score") / _concat_sorted_cells(
        shard, "degree"
    )
    slot_bounds = shard["bounds"][0].as_py()
    slot_sums = np.zeros(slot_bounds[-1])
    for slots, nodes in _iter_slot_node_indices(shard):
        np.add.at(slot_sums, slots, contributions[nodes])
    starts_by_partner = [
        np.arange(start, end, list_length) for start, end in pairwise(slot_bounds)
    ]
    starts = np.concatenate(starts_by_partner)
    return pa.table(
        {
            "shard": np.repeat(
                shard["partners"][0].values.to_numpy(), [*map(len, starts_by_partner)]
            ),
            "sender": pa.repeat(shard["shard"][0], len(starts)),
            "start": pa.array(starts, pa.int32()),
            "shares": _pack_in_place(slot_sums, np.append(starts, len(slot_sums))),
        }
    )


def aggregate_messages(
    shard: pa.Table, messages: pa.Table, base_score: float, damping: float
) -> pa.Table:
    """Compute the new `SCORES` of a shard's blocks from all of its incoming messages."""
    unpacked = (
        _unpack(cell, np.float64)
        for cell in _get_sorted_cells(messages, "shares", ("sender", "start"))
    )
    contributions = _concatenate(unpacked, shard["bounds"][0].as_py()[-1], np.float64)
    block_bounds = np.cumsum([0, *map(len, _get_sorted_cells(shard, "degree"))])
    node_sums = np.zeros(block_bounds[-1])
    for slots, nodes in _iter_slot_node_indices(shard):
        np.add.at(node_sums, nodes, contributions[slots])
    scores = pa.ListArray.from_arrays(block_bounds, base_score + damping * node_sums)
    return pa.table(
        {"shard": shard["shard"], "block": shard["block"].sort(), "score": scores}
    )
