"""Suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

Phase 1 sorts the suffixes into groups that share the same longest Lyndon prefix. It starts with groups
keyed by first byte and processes them in descending order. Each member's prefix is appended to that of
its previous smaller suffix, which then moves to a new group just above its old one. Phase 2 processes
the groups in ascending order and sorts each by the suffix following the prefix, whose rank is already
known. The algorithm needs no renaming or recursion.

The groups of a single text must be processed sequentially, so construction is vectorized across
texts: each step processes the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import concat_ranges, find_run_bounds


class _Step(NamedTuple):
    """One finalized group per text. Each member consists of its prefix, `repeats` more copies, then suffix `after`."""

    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


class _Groups:
    """An ordered partition of the suffixes. Each group occupies a range of slots, and its id is the first slot.

    A group's member list is written on creation, in text order. A suffix that moves to another group leaves
    a stale entry that is skipped on read, so the lists hold at most two entries per suffix.
    """

    def __init__(self, symbols: np.ndarray):
        num_suffixes = len(symbols)
        self.of, self.size, self.ending_at, self.list_begin, self.list_size = np.empty(
            (5, num_suffixes + 1), np.int64
        )
        self.lists = np.empty(2 * num_suffixes, np.int64)
        self.listed = 0
        sorted_keys = np.sort(symbols << 32 | np.arange(num_suffixes))
        bounds = find_run_bounds(sorted_keys >> 32)
        self._make(bounds[:-1], sorted_keys & 0xFFFFFFFF, bounds)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        sizes = self.list_size[group_ids]
        entries = self.lists[concat_ranges(self.list_begin[group_ids], sizes)]
        return entries[self.of[entries] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, prefix_counts: np.ndarray) -> None:
        """Move suffixes to the top of their groups, creating a new group for each count of appended prefixes."""
        old_groups = self.of[suffixes]
        new_keys = old_groups << 32 | prefix_counts
        order = new_keys.argsort(kind="stable")
        old_groups = old_groups[order]
        old_bounds = find_run_bounds(old_groups)
        new_bounds = find_run_bounds(new_keys[order])
        source_groups = old_groups[old_bounds[:-1]]
        num_moved = old_bounds[1:] - old_bounds[:-1]
        num_remaining = self.size[source_groups] - num_moved
        self.size[source_groups] = num_remaining
        self.ending_at[(source_groups + num_remaining)[num_remaining > 0]] = (
            source_groups[num_remaining > 0]
        )
        self._make(
            concat_ranges(source_groups + num_remaining, num_moved)[new_bounds[:-1]],
            suffixes[order],
            new_bounds,
        )

    def _make(
        self, group_ids: np.ndarray, members: np.ndarray, bounds: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        self.of[members] = group_ids.repeat(sizes)
        self.size[group_ids] = self.list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self.list_begin[group_ids] = self.listed + bounds[:-1]
        self.lists[self.listed : self.listed + len(members)] = members
        self.listed += len(members)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts `data[offsets[i]:offsets[i + 1]]`, as positions in `data`."""
    # Each text ends with a sentinel smaller than any of its bytes and uses its own disjoint alphabet.
    sizes = np.diff(offsets) + 1
    text_indices = np.arange(len(sizes)).repeat(sizes)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    is_byte = symbols > 0
    groups = _Groups(symbols + 257 * text_indices)
    steps = list(
        _group_by_lyndon_prefix(groups, is_byte, offsets + np.arange(len(offsets)))
    )
    ranks = _rank_within_groups(steps, groups.of[:-1])
    sorted_suffixes = np.empty(len(data), np.int64)
    sorted_suffixes[(ranks - text_indices - 1)[is_byte]] = np.arange(len(data))
    return sorted_suffixes


def _group_by_lyndon_prefix(
    groups: _Groups, is_byte: np.ndarray, offsets: np.ndarray
) -> Iterator[_Step]:
    # Unprocessed suffixes form a doubly linked list. All processed suffixes are larger, so the left neighbour
    # of a run of members is its previous smaller suffix. Position -1 is the last text's sentinel.
    prev_suffix = np.arange(len(is_byte)) - 1
    next_suffix = np.arange(len(is_byte)) + 1
    lower_bounds = offsets[:-1] + 1
    upper_bounds = offsets[1:]
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = groups.ending_at[upper_bounds[is_active]]
        members = groups.members(upper_bounds)
        predecessors = prev_suffix[members]
        is_run_boundary = np.ones(len(members) + 1, bool)
        is_run_boundary[1:-1] = predecessors[1:] != members[:-1]
        run_bounds = is_run_boundary.nonzero()[0]
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        last_indices = run_bounds[1:] - 1
        prev_smaller = predecessors[run_bounds[:-1]]
        successors = next_suffix[members[last_indices]]
        next_suffix[prev_smaller], prev_suffix[successors] = successors, prev_smaller
        yield _Step(
            members,
            last_indices.repeat(run_lengths) - np.arange(len(members)),
            successors.repeat(run_lengths),
        )
        in_same_text = is_byte[prev_smaller]
        groups.promote(prev_smaller[in_same_text], run_lengths[in_same_text])


def _rank_within_groups(steps: list[_Step], ranks: np.ndarray) -> np.ndarray:
    """Refine `ranks` in place from each suffix's group id to its final rank."""
    for members, repeats, successors in reversed(steps):
        group_ids = ranks[members]
        order = ((group_ids + repeats) << 32 | ranks[successors]).argsort(kind="stable")
        bounds = find_run_bounds(group_ids)
        ranks[members[order]] = concat_ranges(
            group_ids[bounds[:-1]], bounds[1:] - bounds[:-1]
        )
    return ranks
