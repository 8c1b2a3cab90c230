"""Split text into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). It depends only on the
window's bytes, and adjacent windows usually share it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import run_start_mask, mix64

_WINDOWS_PER_CHUNK = 1 << 16
# Bounds the segment length for periodic text, which repeats the same anchor indefinitely.
_MAX_OCCURRENCES = 16


class AnchorSegments(NamedTuple):
    """Runs of windows that share an ``anchor``. ``sightings`` counts its occurrences in each run."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def cut(data: bytes, window_size: int, anchor_bytes: int) -> Iterator[AnchorSegments]:
    """Yield segments of ``data`` such that each window is fully contained in exactly one."""
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1]
        hashes = _substring_hashes(chunk, anchor_bytes)
        min_positions = _sliding_argmin(hashes, window_size - anchor_bytes + 1)
        first_windows = np.flatnonzero(run_start_mask(min_positions))
        anchors = hashes[min_positions[first_windows]].view(np.int64)
        index_in_run = np.arange(len(anchors))
        index_in_run -= np.maximum.accumulate(index_in_run * run_start_mask(anchors))
        bounds = np.append(
            np.flatnonzero(index_in_run % _MAX_OCCURRENCES == 0), len(anchors)
        )
        starts = np.append(first_windows, len(min_positions))[bounds]
        yield AnchorSegments(
            start=starts[:-1] + offset,
            size=starts[1:] - starts[:-1] + window_size - 1,
            anchor=anchors[bounds[:-1]],
            sightings=bounds[1:] - bounds[:-1],
        )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, using prefix doubling from 8-byte words."""
    width = min(length, 8)
    words = np.ndarray(len(data) - width + 1, "<u8", data + bytes(7), strides=1)
    hashes = mix64(words << np.uint64(64 - 8 * width))
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        width += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & index_mask
