"""NumPy array utilities shared by the operators."""

import numpy as np
import pyarrow as pa

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def shift_right(values: np.ndarray, fill_value) -> np.ndarray:
    """Shift values right by one along the last axis, putting ``fill_value`` in the first position."""
    shifted = np.empty_like(values)
    shifted[..., :1] = fill_value
    shifted[..., 1:] = values[..., :-1]
    return shifted


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative integer columns, most significant column first.

    Sorting plain integers is several times faster than ``np.lexsort``, so as many columns as fit
    are bit-packed above the row index. Each value must fit in 63 bits together with the row index.
    """
    n_rows = len(columns[0])
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    order = None
    while pending:
        keys = np.zeros(n_rows, np.int64)
        used_bits = n_rows.bit_length()
        if used_bits + pending[-1][1] > 63:
            raise OverflowError(
                "the values are too wide to be packed with their row numbers"
            )
        while pending and used_bits + pending[-1][1] <= 63:
            column, bit_width = pending.pop()
            keys |= np.left_shift(column, used_bits, dtype=np.int64)
            used_bits += bit_width
        keys = (keys if order is None else keys[order]) | np.arange(n_rows)
        keys.sort()
        keys &= (1 << n_rows.bit_length()) - 1
        order = keys if order is None else order[keys]
    return order


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values in which every output bit depends on every input bit."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
    ):  # SplitMix64 finaliser
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def bit_counts(masks: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Count how many masks in each group have each bit set. Each mask is a row of bytes."""
    bin_offsets = group_ids * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_groups * 256).reshape(-1, 256)
        for byte in masks.T
    )
    return np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` Arrow lists. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(n_lists + 1)), values
    )
