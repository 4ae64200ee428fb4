"""Utilities for processing Arrow text batches in chunks of bounded size."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 * 1024 * 1024
WORD_END_PATTERN = re.compile(rb"[!-~](?= )")


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based value offsets of a string or binary array."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` in a binary array delimited by ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``; a larger row is yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, end)
        start = end


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``SLICE_BYTES`` of ``text`` each, without splitting any text."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in iter_row_slices(
                    to_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
                )
            )
    # The worker outlives the task, so its Arrow memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the text in chunks of about ``SLICE_BYTES``, split only between a word and a space."""
    start = 0
    while word_end := WORD_END_PATTERN.search(text, start + SLICE_BYTES):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]
