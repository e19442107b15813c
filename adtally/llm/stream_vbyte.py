"""Stream VByte encoding of 32-bit integers (Lemire, Kurz and Rupp, IPL 2018).

Each value takes one to four data bytes. The widths of four values are packed into one control byte
and stored in a separate stream, so the decoder can locate values by table lookup without branching.
"""

from __future__ import annotations

import numpy as np

from adtally.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Lookup tables indexed by control byte: value widths, group size, value offsets and bitmasks.
_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _WIDTHS.sum(axis=1).astype(np.uint8)
_STARTS = (_WIDTHS.cumsum(axis=1) - _WIDTHS).astype(np.uint8)
_MASKS = (256**_WIDTHS - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each row, given its value count."""
    return (counts + 3) // 4


def encode(rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Encode rows as control and data bytes, zero-padding each so it decodes independently."""
    n_groups = count_control_bytes(rows.lengths)
    padding_indices = np.repeat(rows.offsets[1:], 4 * n_groups - rows.lengths)
    values = np.insert(
        rows.values.astype("<u4", copy=False), padding_indices, 0
    ).reshape(-1, 4)
    codes = sum((values >= 256**width).view(np.uint8) for width in (1, 2, 3))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = values.view(np.uint8)[_USED_BYTES.take(control, axis=0)]
    control_offsets = lengths_to_offsets(n_groups)
    data_offsets = lengths_to_offsets(_GROUP_BYTES[control])[control_offsets]
    return RaggedArray(control, control_offsets), RaggedArray(data, data_offsets)


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> RaggedArray:
    """Decode consecutive rows from their control bytes, data bytes and per-row value counts."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=(1,))
    starts = lengths_to_offsets(_GROUP_BYTES[control])[:-1, None] + _STARTS.take(
        control, axis=0
    )
    values = uint32_windows.take(starts) & _MASKS.take(control, axis=0)
    padded_counts = 4 * count_control_bytes(counts)
    padding_indices = concat_ranges(
        lengths_to_offsets(padded_counts)[:-1] + counts, padded_counts - counts
    )
    return RaggedArray(
        np.delete(values.ravel(), padding_indices), lengths_to_offsets(counts)
    )
