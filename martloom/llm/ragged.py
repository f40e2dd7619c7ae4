"""Ragged arrays backed by a flat NumPy array, and array utilities shared by several operators."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each maximal run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum in log2(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string or byte string."""
    items = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([xxhash.xxh3_64_intdigest(item, seed) for item in items], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> Self:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """View a string or binary column as rows of ``dtype`` items. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """Build a ragged array from a list column. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each element of ``values``."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> Self:
        return self.from_binary(self.to_binary().take(indices), self.values.dtype)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace. Returns each text's dictionary-encoded words and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(words.dictionary, "").as_py())
    return (
        Ragged(
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        ),
        words.dictionary,
    )
