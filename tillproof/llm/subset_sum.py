"""Bounded subset sum over a histogram of lengths, using an integer bitset of reachable sums."""

from __future__ import annotations

from collections.abc import Iterable


def closest_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int, limit: int
) -> dict[int, int]:
    """Return item counts per length whose total length is closest to ``target`` without exceeding ``limit``.

    ``length_counts`` yields distinct positive lengths with their counts. It is consumed only until the
    target is reachable, and earlier lengths are preferred. Ties go to the smaller sum.
    """
    reachable = 1
    limit_mask = (2 << limit) - 1
    history = []
    for length, count in length_counts:
        if reachable >> target & 1:
            break
        prev_reachable = reachable
        remaining = min(count, limit // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... items can represent every count.
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & limit_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable != prev_reachable:
            history.append((length, prev_reachable))

    total = _nearest_set_bit(reachable, target)
    selected_counts = {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + 1
            total -= length
    return selected_counts


def _nearest_set_bit(bits: int, position: int) -> int:
    below = (bits & ((2 << position) - 1)).bit_length() - 1
    upper_bits = bits >> position
    above = position + (upper_bits & -upper_bits).bit_length() - 1
    return above if upper_bits and above - position < position - below else below
