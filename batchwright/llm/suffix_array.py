"""Non-recursive suffix array construction by grouping, in linear work (GSACA; Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix. It starts with one group per first byte
and processes the groups in descending order. The Lyndon prefix of each member's previous smaller
suffix is extended by the member's own, so that suffix moves to a new group just above its old one.
Phase two processes the groups in ascending order and sorts each by the suffixes that follow the
common prefix, which belong to lower groups and are therefore already ranked.

The groups of a single text must be processed sequentially. To vectorize the algorithm, many texts
are sorted at once, and each step processes the next group of every text.
"""

import numpy as np

from batchwright.llm.arrays import concat_ranges, find_run_bounds, argsort_rows


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text `data[bounds[i]:bounds[i + 1]]`, as `data` offsets."""
    size = len(data)
    # Index `size` is a sentinel for the empty suffix of every text, which has rank 0.
    rank = np.zeros(size + 1, np.int64)
    for members, slots, primary_key, next_smaller in reversed(
        _build_lyndon_groups(data, bounds)
    ):
        rank[
            members[
                (primary_key * (size + 1) + rank[next_smaller]).argsort(kind="stable")
            ]
        ] = (slots + 1)
    suffixes = np.empty(size, np.int64)
    suffixes[rank[:size] - 1] = np.arange(size)
    return suffixes


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first suffix array slot.

    A group's member list is written once, in position order, when the group is created. Members
    that move to another group are deleted lazily, by skipping them on read, so the cost of a move
    does not depend on the group size.
    """

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.group_of, self.sizes, self.list_start, self.list_size = np.empty(
            (4, size), np.int32
        )
        self.ending_at = np.empty(size + 1, np.int32)
        self.lists = np.empty(2 * size, np.int32)
        self.n_listed = 0
        order = argsort_rows(keys)
        bounds = find_run_bounds(keys[order])
        self._create(order, bounds, bounds[:-1])

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of `groups`, group by group and in position order."""
        entries = self.lists[
            concat_ranges(self.list_start[groups], self.list_size[groups])
        ].astype(np.intp)
        return entries[self.group_of[entries] == groups.repeat(self.list_size[groups])]

    def promote(self, suffixes: np.ndarray, n_children: np.ndarray) -> None:
        """Move `suffixes` to new groups at the top of their old ones, by ascending `n_children`."""
        old_groups = self.group_of[suffixes].astype(np.intp)
        keys = old_groups * len(self.ending_at) + n_children
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        bounds = find_run_bounds(old_groups)
        source_groups = old_groups[bounds[:-1]]
        n_moved = bounds[1:] - bounds[:-1]
        n_remaining = self.sizes[source_groups] - n_moved
        self.sizes[source_groups] = n_remaining
        self.ending_at[(source_groups + n_remaining)[n_remaining > 0]] = source_groups[
            n_remaining > 0
        ]
        bounds = find_run_bounds(keys[order])
        self._create(
            suffixes[order],
            bounds,
            concat_ranges(source_groups + n_remaining, n_moved)[bounds[:-1]],
        )

    def _create(
        self, suffixes: np.ndarray, bounds: np.ndarray, groups: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        self.group_of[suffixes] = groups.repeat(sizes)
        self.sizes[groups] = self.list_size[groups] = sizes
        self.list_start[groups] = self.n_listed + bounds[:-1]
        self.ending_at[groups + sizes] = groups
        self.lists[self.n_listed : self.n_listed + len(suffixes)] = suffixes
        self.n_listed += len(suffixes)


def _build_lyndon_groups(
    data: np.ndarray, bounds: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Run phase one and return each step's members, their suffix array slots and two sort keys.

    A member consists of one or more repetitions of its Lyndon prefix followed by a smaller suffix.
    The primary key orders by group and repetition count; the secondary key is that smaller suffix.
    """
    size, lengths = len(data), np.diff(bounds)
    groups = _SuffixGroups(np.arange(len(lengths)).repeat(lengths) << 8 | data)
    starts = bounds[:-1][lengths > 0]
    ends = bounds[1:][lengths > 0]

    # Suffixes are removed from this doubly linked list when their group is processed. None of the
    # remaining ones is in a higher group, so a neighbour outside the current group is the previous
    # or next smaller suffix.
    prev_link = np.arange(-1, size)
    next_link = np.arange(1, size + 2)
    prev_link[starts], next_link[ends - 1] = size, size

    steps = []
    while len(ends):
        current_groups = groups.ending_at[ends].astype(np.intp)
        members = groups.members(current_groups)
        sizes = groups.sizes[current_groups]
        predecessors = prev_link[members]
        is_run_bound = np.ones(len(members) + 1, bool)
        is_run_bound[1:-1] = predecessors[1:] != members[:-1]
        run_bounds = is_run_bound.nonzero()[0]
        n_children = run_bounds[1:] - run_bounds[:-1]
        parents = predecessors[run_bounds[:-1]]
        next_smaller = next_link[members[run_bounds[1:] - 1]]
        next_link[parents], prev_link[next_smaller] = next_smaller, parents

        n_later_in_run = run_bounds[1:].repeat(n_children) - np.arange(
            1, len(members) + 1
        )
        primary_key = current_groups.repeat(sizes) + n_later_in_run
        steps.append(
            (
                members,
                concat_ranges(current_groups, sizes),
                primary_key,
                next_smaller.repeat(n_children),
            )
        )

        has_parent = parents != size
        groups.promote(parents[has_parent], n_children[has_parent])
        unfinished = current_groups > starts
        starts = starts[unfinished]
        ends = current_groups[unfinished]
    return steps
