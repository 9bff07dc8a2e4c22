"""Sending very many small items to the task that owns their key, in packed, sorted arrays.

Items are the columns of a matrix of 64-bit numbers, whose first row holds their keys. A message has
all that one task has for another. Sorted and compressed, an item takes a few bytes, where a row of
its own would take tens. A key's shard is its remainder by the number of shards, so that more shards
do not make the steps between the keys of a message any longer.
"""

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from typeshift.llm.execution import Batches, Columns, map_batches, find_run_boundaries

# A task holds about this many items before it sends them off.
MAX_BUFFERED_ITEMS = 1 << 19
# A task writes to at most this many others, so that messages stay large. More take several hops.
FAN_OUT = 1 << 10

MESSAGE_SCHEMA = "target int, kind int, message binary"


class Kind(IntEnum):
    """What a message holds. A task receives them in this order."""

    OWNED = 0
    ITEMS = 1
    RESULTS = 2


MessageParts = Iterator[tuple[Kind, np.ndarray]]


def shuffle_to_shards(
    frame: DataFrame,
    produce: Callable[[Batches], MessageParts],
    n_shards: int,
    *,
    owned: DataFrame | None = None,
    combine: Callable[[np.ndarray], np.ndarray] = lambda items: items,
) -> DataFrame:
    """Messages, for ``receive``, in which partition ``n`` has the produced items of shard ``n``.

    Results are carried along as they are, and ``owned`` messages go to their ``target``. On the
    way, ``combine`` may reduce the items that meet.
    """
    widths = [1]
    while widths[0] * FAN_OUT < n_shards:
        widths.insert(0, widths[0] * FAN_OUT)
    frame = map_batches(
        frame, _make_sender(produce, n_shards, widths[0], None), MESSAGE_SCHEMA
    )
    for width in widths[1:]:
        arrived = frame.repartitionById(n_shards, "target")
        frame = map_batches(
            arrived, _make_sender(receive, n_shards, width, combine), MESSAGE_SCHEMA
        )
    if owned is None:
        return frame.repartitionById(n_shards, "target")
    return (
        frame.union(owned)
        .repartitionById(n_shards, "target")
        .sortWithinPartitions("kind")
    )


def receive(batches: Batches) -> MessageParts:
    for batch in batches:
        for kind, message in zip(batch["kind"].to_pylist(), batch["message"]):
            yield Kind(kind), deserialize_items(message.as_buffer())


def serialize_items(items: np.ndarray, stride: int = 1) -> bytes:
    """Keys as differences, repetitive rows by dictionary, and all as compressed planes of bytes.

    All keys must have the same remainder by ``stride``, which is then stored only once.
    """
    grid = np.array([stride, *items[0, :1] % stride])
    arrays, planes = [grid, np.diff(items[0] // stride, prepend=0)], []
    for row in items[1:]:
        coded = pa.array(row).dictionary_encode()
        repeats = 2 * len(coded.dictionary) < len(row)
        arrays += map(
            np.asarray, (coded.dictionary, coded.indices) if repeats else (row[:0], row)
        )
    for array in (array.astype("<u8") for array in arrays):
        width = (int(array.max(initial=0)).bit_length() + 7) // 8
        planes.append(array.view(np.uint8).reshape(-1, 8)[:, :width].T)
    header = np.array(
        [len(planes), *(size for plane in planes for size in plane.shape)], "<i4"
    )
    body = b"".join(np.ascontiguousarray(plane).tobytes() for plane in planes)
    return header.tobytes() + pa.compress(body, "zstd", asbytes=True)


def deserialize_items(message: bytes | pa.Buffer) -> np.ndarray:
    n_arrays = np.frombuffer(message, "<i4", 1).item()
    shapes = np.frombuffer(message, "<i4", 2 * n_arrays, 4).reshape(-1, 2)
    sizes, arrays = shapes.prod(axis=1), []
    body = pa.decompress(message[4 + 8 * n_arrays :], sizes.sum(), "zstd")
    for shape, data in zip(
        shapes, np.split(np.frombuffer(body, np.uint8), np.cumsum(sizes))
    ):
        array = np.zeros((shape[1], 8), np.uint8)
        for place, plane in enumerate(data.reshape(shape)):
            array[:, place] = plane
        arrays.append(array.view("<i8").ravel())
    (stride, *remainder), steps, *others = arrays
    rows = (
        values[row] if len(values) else row
        for values, row in zip(others[::2], others[1::2])
    )
    return np.stack([np.cumsum(steps) * stride + sum(remainder), *rows])


def _make_sender(
    produce: Callable[[Batches], MessageParts],
    n_shards: int,
    width: int,
    combine: Callable | None,
) -> Callable[[Batches], Iterable[Columns]]:
    """Send each item to some task among the ``width`` consecutive ones that include its owner.

    That choice depends on the item and the sending partition alone, so a retry repeats it.
    """

    def addressed(held: list[np.ndarray], sender: int) -> Columns:
        items = np.hstack(held) if combine is None else combine(np.hstack(held))
        order = np.argsort(items[0])
        blocks = items[0, order] % n_shards // width
        by_block = np.argsort(blocks.astype(np.uint16), kind="stable")
        bounds, order = find_run_boundaries(blocks[by_block]), order[by_block]
        firsts = blocks[by_block[bounds[:-1]]] * width
        targets = firsts + sender % np.minimum(width, n_shards - firsts)
        stride = n_shards if width == 1 else 1
        messages = [
            serialize_items(items.take(order[a:b], axis=1), stride)
            for a, b in pairwise(bounds)
        ]
        return targets, [Kind.ITEMS] * len(targets), messages

    def send_items(batches: Batches) -> Iterator[Columns]:
        sender = TaskContext.get().partitionId()
        held = []
        n_held = 0
        for kind, items in produce(batches):
            if kind == Kind.RESULTS:
                yield [sender % n_shards], [kind], [serialize_items(items)]
                continue
            held.append(items)
            if (n_held := n_held + items.shape[1]) >= MAX_BUFFERED_ITEMS:
                yield addressed(held, sender)
                held, n_held = [], 0
        if n_held:
            yield addressed(held, sender)

    return send_items
