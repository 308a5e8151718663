"""Hashing and grouping of NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` items from each position on. Items past the end count as zero."""
    padded = np.zeros(len(items) + width - 1, np.uint64)
    padded[: len(items)] = items
    hashes = padded[: len(items)].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(items)]
    return mix64(hashes)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """A hash of the values along the last axis."""
    hashes = np.zeros(rows.shape[:-1], np.uint64)
    for column in np.moveaxis(rows, -1, 0):
        hashes *= GOLDEN_GAMMA
        hashes += column
    return mix64(hashes)


def group_offsets(sizes) -> np.ndarray:
    """Where each of consecutive groups begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of groups of the given sizes: its group, and its place in that."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - group_offsets(sizes)[group]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of neighbours that are equal in all columns."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of hashes, by way of NumPy's far faster sort of plain values."""
    # Each index rides in the low bits of its hash. The few that this misplaces are put right after.
    bits = len(hashes).bit_length()
    tagged = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & (1 << bits) - 1).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorise(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes, and the place of each hash among them."""
    order = argsort_hashes(hashes)
    in_order = hashes[order]
    places = np.empty_like(order)
    starts, lengths = find_runs(in_order)
    places[order] = np.repeat(np.arange(len(starts)), lengths)
    return in_order[starts], places


def sum_by_hash(hashes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Where each distinct hash first occurs, those hashes in order, and their sums of integers."""
    order = argsort_hashes(hashes)
    in_order = hashes.take(order)
    starts, _ = find_runs(in_order)
    # Most runs are of one, and ``reduceat`` pays for each far more than a running sum does.
    limits = np.append(starts, len(order))
    sums = (np.diff(group_offsets(own.take(order)).take(limits)) for own in values)
    return [order.take(starts), in_order.take(starts), *sums]


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """For each hash, the index at which it first occurs."""
    order = argsort_hashes(keys)
    starts, lengths = find_runs(keys[order])
    first = np.empty_like(order)
    first[order] = np.repeat(order[starts], lengths)
    return first


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    opened = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(opened[:size]) > 0


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold a single heavier item."""
    totals = group_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def build_hash_index(hashes: np.ndarray) -> np.ndarray:
    """For sorted hashes, where each value of their leading bits begins. ``find`` uses it."""
    bits = len(hashes).bit_length() + 1
    leading = (hashes >> (64 - bits)).astype(np.int64)
    return group_offsets(np.bincount(leading, minlength=1 << bits)).astype(np.int32)


def lookup_hashes(
    hashes: np.ndarray, directory: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The first index of each wanted hash among sorted hashes, or -1, in constant expected time."""
    slots = (wanted >> (65 - len(directory).bit_length())).view(np.int64)
    places = directory.take(slots)
    found = np.full(len(wanted), -1)
    looking = np.flatnonzero(places < directory[1:].take(slots))
    places = places.take(looking).astype(np.int64)
    while len(looking):
        met = hashes.take(places)
        sought = wanted.take(looking)
        found[looking] = np.where(met == sought, places, -1)
        goes_on = np.flatnonzero((met < sought) & (places < len(hashes) - 1))
        looking = looking.take(goes_on)
        places = places.take(goes_on) + 1
    return found
