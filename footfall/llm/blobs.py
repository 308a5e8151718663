"""Serialise many small values into one blob that Spark can store or shuffle as a single row."""

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import group_offsets


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialise a record batch as an Arrow IPC stream with per-column zstd compression."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(blob: bytes) -> pa.RecordBatch:
    """Deserialise a record batch written by ``pack_rows``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob, options=options).read_next_batch()


def pack_numbers(values: np.ndarray) -> bytes:
    """Serialise non-negative integers, compressing per byte plane so small values stay compact."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    raw_bytes = values.astype(f"<u{width}").view(np.uint8)
    return pack_rows(
        pa.record_batch({str(i): raw_bytes[i::width].copy() for i in range(width)})
    )


def unpack_numbers(blob: bytes) -> np.ndarray:
    """Deserialise ``pack_numbers`` output into the smallest unsigned dtype that fits."""
    byte_planes = [column.to_numpy() for column in unpack_rows(blob).columns]
    return np.stack(byte_planes, axis=1).view(f"<u{len(byte_planes)}").ravel()


def encode_groups(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each consecutive group of values or rows as one uncompressed binary value."""
    offsets = pa.array(group_offsets(sizes) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode_groups(groups: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the output of ``encode_groups`` into a single concatenated array."""
    return np.frombuffer(b"".join(groups.to_numpy()), dtype)
