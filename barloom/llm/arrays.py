"""NumPy and Arrow helpers for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of this size to bound a task's temporary arrays and keep them in the CPU cache.
SLICE_BYTES = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges of segments totalling at most ``max_size``. A larger segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array with one element per segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def release_freed_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, then release unused memory. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in iter_bounded_ranges(sizes_to_offsets(sizes + 1), max_bytes):
        yield texts[start:end].fill_null("")
    release_freed_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each batch, sliced by :func:`iter_text_slices`."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
        )

    return text_udf


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines, in order: segment ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        return cls._not_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        """Split texts into lines, dropping blank ones."""
        return cls._not_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def _not_blank(cls, lists: pa.ListArray) -> TextSegments:
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return cls(
            encoded.dictionary,
            codes[non_blank],
            pc.list_parent_indices(lists).to_numpy()[non_blank],
            len(lists),
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the segments of each text, or sum their ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)
