"""Flat array representations of text batches for vectorized processing with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


@dataclass(frozen=True)
class Symbols:
    """A batch of texts represented as sequences of symbols, such as bytes or words.

    Text ``t`` contains symbols ``offsets[t]`` up to ``offsets[t + 1]``. Symbol ``s`` is stored in
    ``data[bounds[s]:bounds[s + 1]]`` and starts at byte ``origins[s]`` of the concatenated original texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def as_bytes(texts: pa.Array) -> Symbols:
    """Split texts into one symbol per byte. Null texts have no symbols."""
    data, offsets = flatten(texts)
    positions = np.arange(len(data) + 1)
    return Symbols(data, positions, positions, offsets)


def as_words(texts: pa.Array) -> Symbols:
    """Split texts on ASCII whitespace into one symbol per word, each stored with a single trailing space."""
    data, offsets = flatten(texts)
    padded = np.insert(data, offsets[1:], SPACE)
    is_whitespace = (padded == SPACE) | ((padded >= 0x09) & (padded <= 0x0D))
    follows_whitespace = np.roll(is_whitespace, 1)
    word_starts = np.flatnonzero(follows_whitespace & ~is_whitespace)
    text_offsets = np.searchsorted(word_starts, offsets + np.arange(len(offsets)))

    padded[is_whitespace & (padded != SPACE)] = SPACE
    normalized = padded[~(is_whitespace & follows_whitespace)]
    bounds = np.append(0, np.flatnonzero(normalized == SPACE) + 1)
    origins = np.append(word_starts - owners(text_offsets), len(data))
    return Symbols(normalized, bounds, origins, text_offsets)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields
) -> pa.Array:
    """Build ``num_lists`` lists of structs. ``parent_indices`` gives each struct's list and must be ascending."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), structs
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers so the high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
