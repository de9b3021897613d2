"""Find buckets shared by multiple nodes, when each node has hundreds and most are singletons.

One row per node and bucket would be many times larger than the input. Instead, the key space is
partitioned into ranges, and each slice of consecutive nodes emits one packet per range, with six
bytes per bucket: 32 bits of the key and the node's offset within the slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from platesift.llm.arrays import run_offsets, utf8_bytes
from platesift.llm.cluster import map_groups

# At this size, about one key in 4,000 collides by chance, which only costs an extra comparison.
KEYS_PER_RANGE = 2**20
NODES_PER_SLICE = 2**13

_MIN_RANGES = 256
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("place", "<u2")])


def required_range_count(key_count: int) -> int:
    """Return the number of ranges needed for each range's keys to fit in one task."""
    return max(math.ceil(key_count / KEYS_PER_RANGE), _MIN_RANGES)


def to_range_keys(hashes: np.ndarray, range_count: int) -> np.ndarray:
    """Reduce unsigned 64-bit hashes to a range ID (high bits) and a 32-bit key within the range."""
    return ((hashes >> 32) % range_count << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def find_shared_buckets(
    nodes: DataFrame, get_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``(group, node)`` for each key that a node shares with another, using one shuffle.

    ``node`` must be unique and non-negative, and should be mostly sequential across rows.
    ``get_keys`` returns each row's keys from :func:`to_range_keys`. A slice sends at most two nodes
    per key to its range. The rest are known to share the key and are routed separately, so a huge
    bucket does not overload a single task.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            for start, stop in pairwise(
                run_offsets(node_ids // NODES_PER_SLICE).tolist()
            ):
                yield from _build_packets(
                    node_ids[start:stop], get_keys(batch[start:stop])
                )

    packets = nodes.mapInArrow(
        pack, "route long, range long, base long, entries binary"
    )
    return map_groups(packets, "route", _find_duplicate_keys, "group long, node long")


def _build_packets(node_ids: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the packets for one slice. A negative ``route`` marks keys known to be shared."""
    base = node_ids.min()
    keys = np.sort(keys, axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    node_offsets = np.repeat(
        (node_ids - base).astype(np.uint16), is_first_occurrence.sum(axis=1)
    )
    keys = keys[is_first_occurrence]
    order = np.argsort(keys)
    keys = keys[order]
    node_offsets = node_offsets[order]
    is_known_shared = np.zeros(len(keys), bool)
    is_known_shared[2:] = keys[2:] == keys[:-2]
    for known_shared in np.unique(is_known_shared):
        selected_keys = keys[is_known_shared == known_shared]
        entries = np.empty(len(selected_keys), _ENTRY_DTYPE)
        entries["key"], entries["place"] = (
            selected_keys,
            node_offsets[is_known_shared == known_shared],
        )
        range_offsets = run_offsets(selected_keys >> 32)
        range_ids = selected_keys[range_offsets[:-1]] >> 32
        buffers = map(
            pa.py_buffer,
            (
                (range_offsets * _ENTRY_DTYPE.itemsize).astype(np.int32),
                entries.tobytes(),
            ),
        )
        yield pa.record_batch(
            {
                "route": ~(base + range_ids) if known_shared else range_ids,
                "range": range_ids,
                "base": np.full_like(range_ids, base),
                "entries": pa.Array.from_buffers(
                    pa.binary(), len(range_ids), [None, *buffers]
                ),
            }
        )


def _find_duplicate_keys(packets: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = utf8_bytes(packets["entries"])
    entries = data.view(_ENTRY_DTYPE)
    sizes = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    route, range_ids, base = (
        np.repeat(packets[name].to_numpy(), sizes)
        for name in ("route", "range", "base")
    )
    keys = range_ids << 32 | entries["key"]
    is_shared = (route < 0) | pd.Index(keys).duplicated(keep=False)
    return pa.record_batch(
        {"group": keys[is_shared], "node": (base + entries["place"])[is_shared]}
    )
