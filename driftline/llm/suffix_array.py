"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending order. Each member
points to its previous smaller suffix, whose known prefix is extended by the member's prefix and which therefore moves
to a new group just above its old one. By the time a group is processed, its members share their longest Lyndon prefix.
Phase two sorts the groups in ascending order. Each member consists of repetitions of its prefix followed by an already
ranked suffix from a lower group, so the repetition count and that suffix's rank determine the order within the group.

Both phases are sequential within a text, so they are vectorized across many short texts: each array operation
processes one group per text.
"""

from __future__ import annotations

import numpy as np

from driftline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)
from driftline.llm.texts import TextBatch


def build_suffix_arrays(texts: TextBatch) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.data``."""
    groups = _SuffixGroups(texts)
    groups.refine()
    groups.emit()
    return np.delete(groups.order - groups.text - 1, groups.sentinels)


class _SuffixGroups:
    """Ordered suffix groups for each text. A group is a contiguous range of ``order``, identified by its first slot."""

    def __init__(self, texts: TextBatch) -> None:
        # Treat each text as circular, with a sentinel smaller than any byte between its end and its start.
        offsets = lengths_to_offsets(texts.lengths + 1)
        self.sentinels = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.text = offsets_to_segment_ids(offsets)
        positions = np.arange(offsets[-1])
        symbols = (
            np.insert(texts.data.astype(np.int64) + 1, texts.offsets[:-1], 0)
            + 257 * self.text
        )
        self.order = np.sort(symbols << 31 | positions) & (1 << 31) - 1
        group_starts, sizes = find_runs(symbols[self.order])
        self.slot, self.group, self.size, self.copies = (
            np.empty_like(positions) for _ in range(4)
        )
        self.slot[self.order] = positions
        self.group[self.order] = np.repeat(group_starts, sizes)
        self.size[group_starts] = sizes
        # Doubly linked list of the suffixes in unprocessed groups. When a suffix is processed, each neighbour is
        # either in the same group or the nearest smaller suffix on that side.
        self.previous = positions - 1
        self.following = positions + 1
        self.following[self.lasts] = self.sentinels

    def refine(self) -> None:
        """Split the groups in descending order until the suffixes in each share one Lyndon prefix."""
        cursors, lower_bounds = self.lasts, self.sentinels
        while (is_active := cursors > lower_bounds).any():
            cursors = cursors[is_active]
            lower_bounds = lower_bounds[is_active]
            group_starts = self.group[self.order[cursors]]
            members = np.sort(
                self.order[concat_ranges(group_starts, cursors - group_starts + 1)]
            )
            # Members with adjacent prefixes form a run and share the previous smaller suffix of its first member.
            previous = self.previous[members]
            is_boundary = np.ones(len(members) + 1, bool)
            is_boundary[1:-1] = previous[1:] != members[:-1]
            (run_offsets,) = is_boundary.nonzero()
            parents = previous[run_offsets[:-1]]
            ends = self.following[members[run_offsets[1:] - 1]]
            self.following[parents], self.previous[ends] = ends, parents
            child_counts = run_offsets[1:] - run_offsets[:-1]
            self.following[members] = ends.repeat(child_counts)
            self.copies[members] = run_offsets[1:].repeat(child_counts) - np.arange(
                len(members)
            )
            self._promote(parents, child_counts)
            cursors = group_starts - 1

    def _promote(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move ``parents`` into new groups at the end of their old groups, ordered by ascending child count."""
        keys = self.group[parents] << 32 | child_counts
        sort_order = keys.argsort(kind="stable")
        parents = parents[sort_order]
        keys = keys[sort_order]
        starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self.size[old_groups] -= moved_counts
        boundaries = old_groups + self.size[old_groups]
        slots = concat_ranges(boundaries, moved_counts)
        boundaries = boundaries.repeat(moved_counts)

        starts, sizes = find_runs(keys)
        self.size[slots[starts]] = sizes
        self.group[parents] = slots[starts].repeat(sizes)

        freed_slots = self.slot[parents]
        occupants = self.order[slots]
        freed_slots = freed_slots[freed_slots < boundaries]
        displaced = occupants[self.group[occupants] < boundaries]
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[slots], self.slot[parents] = parents, slots

    def emit(self) -> None:
        """Sort the suffixes within each group, processing the groups in ascending order."""
        group_starts, sizes = find_runs(self.group[self.order])
        group_starts = group_starts[sizes > 1]
        cursors, remaining = find_runs(self.text[group_starts])
        while len(cursors):
            slots = concat_ranges(
                group_starts[cursors], self.size[group_starts[cursors]]
            )
            members = self.order[slots]
            keys = (
                self.group[members] + self.copies[members] << 32
                | self.slot[self.following[members]]
            )
            members = members[keys.argsort(kind="stable")]
            self.order[slots], self.slot[members] = members, slots
            cursors = cursors[remaining > 1] + 1
            remaining = remaining[remaining > 1] - 1
