"""NumPy helpers for ragged arrays: many short lists stored as one flat array with offsets."""

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SLICE_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of all values that occur more than once, detected by sorting."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any interval. Intervals may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys`` and return the matching indices in ``queries`` and ``keys``."""
    positions = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(positions < len(keys))
    match_indices = in_bounds[keys[positions[in_bounds]] == queries[in_bounds]]
    return match_indices, positions[match_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX64_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash per byte slice. Short slices are vectorized, eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def update_hashes(
        hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        hashes = mix64(
            hashes ^ uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(
            pending := np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SLICE_BYTES))
        ):
            hashes[pending] = update_hashes(
                hashes[pending], starts[pending] + 8, lengths[pending] - 8
            )
        return hashes

    hashes = update_hashes(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER, starts, lengths
    )
    for i in np.flatnonzero(lengths > _SHORT_SLICE_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def rolling_hash(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window by combining two possibly overlapping halves."""
    if window_size == 1:
        return hashes
    half_hashes = rolling_hash(hashes, (window_size + 1) // 2)
    shift = window_size // 2
    return mix64(
        half_hashes[:-shift] * _HASH_MULTIPLIER
        + half_hashes[shift:]
        + np.uint64(window_size)
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    if window_size == 1:
        return values
    half_mins = rolling_min(values, (window_size + 1) // 2)
    shift = window_size // 2
    return np.minimum(half_mins[:-shift], half_mins[shift:])


def from_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_objects(values: pa.Array) -> np.ndarray:
    """Convert a string or binary column to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def decode_code_points(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 strings delimited by ``byte_offsets`` to code points and code point offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    continuation_indices = np.flatnonzero(data >> 6 == 2)
    return code_points, byte_offsets - np.searchsorted(
        continuation_indices, byte_offsets
    )
