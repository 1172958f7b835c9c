"""NumPy helpers shared by the operators' executor-side code."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_run_start = run_start_mask(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges `(a[i], b[i])`."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
