"""Arrow and NumPy helpers for the texts of one batch, inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedWords(NamedTuple):
    """The words of some texts, in order: each one's text and its place in ``distinct``."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def iter_text_blocks(
    texts: pa.Array, most_bytes: int
) -> Iterator[tuple[slice, pa.Array]]:
    """Cut texts into runs of at most ``most_bytes``, to bound working memory; null becomes empty.

    A longer text is a run of its own. Each run comes with its rows.
    """
    texts = texts.fill_null("").cast(pa.string())
    offsets, _ = to_string_buffers(texts)
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, int(offsets[start]) + most_bytes, side="right") - 1
        )
        rows = slice(start, max(int(fitting), start + 1))
        yield rows, texts[rows]
        start = rows.stop
    # Workers outlive their tasks, and would otherwise keep each operator's peak on top of the last.
    pa.default_memory_pool().release_unused()


def to_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts, followed by where the last ends, and all their UTF-8 bytes."""
    if len(texts) == 0:
        return np.zeros(1, np.int32), np.empty(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def from_string_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of ``string_bytes``: the values that lie between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedWords:
    """The runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    owners = pc.list_parent_indices(lists)
    words = lists.flatten()
    real = pc.not_equal(pc.binary_length(words), 0)
    if real.false_count:
        owners = owners.filter(real)
        words = words.filter(real)
    encoded = words.dictionary_encode()
    return TokenizedWords(
        owners.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... counted afresh for each of some consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
