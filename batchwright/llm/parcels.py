"""Pack many small integer records into one Spark row to reduce shuffle size.

Some operators shuffle one record per token. As individual rows, these would be several times the
size of the corpus, so each task packs all its records for a shard into one binary message. The
layout is columnar, and each column uses only as many bytes per value as it needs.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchwright.llm.arrays import find_run_bounds, argsort_rows


def get_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store any value from 0 to `max_value`."""
    return max(1, (int(max_value).bit_length() + 7) // 8)


def pack(values: np.ndarray, width: int, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack `values` into a binary column, split into rows at `bounds` (default: a single row)."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    low_bytes = np.ascontiguousarray(values, "<i8").view(_make_record_dtype(width))[
        "value"
    ]
    offsets = pa.array(bounds * width, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(low_bytes.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack all rows of a packed column into one array. Only 8-byte values can be negative."""
    data = b"".join([*packed.to_pylist(), bytes(8)])
    values = np.ndarray(((len(data) - 8) // width,), "<i8", data, strides=(width,))
    return values & (-1 if width == 8 else (1 << 8 * width) - 1)


def _make_record_dtype(width: int) -> np.dtype:
    return np.dtype({"names": ["value"], "formats": [f"V{width}"], "itemsize": 8})


class PackedMessageFormat:
    """A message row format: `shard`, `sender` and one packed column per byte width in `widths`."""

    def __init__(self, widths: Sequence[int]):
        self.widths = {f"column_{n}": width for n, width in enumerate(widths)}
        self.schema = ", ".join(
            ["shard long, sender long", *(f"{c} binary" for c in self.widths)]
        )

    def send(
        self, sender: int, shards: np.ndarray, columns: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records into one message per non-empty shard, preserving order within each shard."""
        order = argsort_rows(shards)
        bounds = find_run_bounds(shards[order])
        messages = {
            "shard": shards[order[bounds[:-1]]],
            "sender": np.full(len(bounds) - 1, sender),
        }
        for (name, width), column in zip(self.widths.items(), columns, strict=True):
            messages[name] = pack(column[order], width, bounds)
        return pa.record_batch(messages)

    def open(self, messages: pa.RecordBatch) -> list[np.ndarray]:
        """Unpack `messages` into one array per column, concatenated in message order."""
        return [unpack(messages[name], width) for name, width in self.widths.items()]

    def sizes(self, messages: pa.RecordBatch) -> np.ndarray:
        """Return the number of records in each message."""
        name, width = next(iter(self.widths.items()))
        return pc.binary_length(messages[name]).to_numpy() // width


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach `min_bytes`, to amortize per-batch overhead."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
