"""Non-recursive, linear-time suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one partitions the suffixes into sorted groups with
equal Lyndon prefixes. Phase two induces the order within each group from the order of the next smaller suffixes.
"""

import numpy as np

_OPEN = -2


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Return each suffix's group, each group's first rank, and each suffix's previous smaller suffix (-1 if none).

    Suffixes are initially bucketed by first byte, and groups are processed in descending order. A group's members
    extend the prefixes of their previous smaller suffixes, which therefore move to new groups directly above their
    old ones. Suffixes referenced by more members move to higher groups.
    """
    symbols = np.frombuffer(text, np.uint8)
    sizes = np.bincount(symbols, minlength=256).tolist()
    members = [
        bucket.tolist()
        for bucket in np.split(
            np.argsort(symbols, kind="stable"), np.cumsum(sizes)[:-1]
        )
    ]
    prev_group = list(range(-1, 255))
    next_group = list(range(1, 257))
    first_rank = [0] * 256
    group_ids = list(text)
    # The extra entry is a sentinel at index -1 that terminates every pointer chain.
    prev_smaller = [_OPEN] * (len(text) + 1)
    group, rank = 255, len(text)
    while group >= 0:
        rank -= sizes[group]
        first_rank[group] = rank
        ref_counts: dict[int, int] = {}
        for suffix in members[group]:
            if group_ids[suffix] == group:
                smaller = suffix - 1
                while prev_smaller[smaller] != _OPEN:
                    smaller = prev_smaller[smaller]
                prev_smaller[suffix] = smaller
                if smaller >= 0 and sizes[group_ids[smaller]] > 1:
                    ref_counts[smaller] = ref_counts.get(smaller, 0) + 1
        members[group] = None
        if ref_counts:
            groups_by_count: dict[int, dict[int, list[int]]] = {}
            for suffix, count in ref_counts.items():
                groups_by_count.setdefault(count, {}).setdefault(
                    group_ids[suffix], []
                ).append(suffix)
            for count in sorted(groups_by_count, reverse=True):
                for old_group, suffixes in groups_by_count[count].items():
                    if len(suffixes) < sizes[old_group]:
                        new_group = len(sizes)
                        sizes[old_group] -= len(suffixes)
                        sizes.append(len(suffixes))
                        members.append(suffixes)
                        first_rank.append(0)
                        prev_group.append(old_group)
                        next_group.append(next_group[old_group])
                        prev_group[next_group[old_group]] = next_group[old_group] = (
                            new_group
                        )
                        for suffix in suffixes:
                            group_ids[suffix] = new_group
        group = prev_group[group]
    return group_ids, first_rank, prev_smaller


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    group_ids, next_rank, prev_smaller = _lyndon_groups(text)
    # The empty suffix sorts first. Each suffix induces those whose next smaller suffix it is, always at a higher rank.
    order = [len(text)] * (len(text) + 1)
    for suffix in order:
        current = suffix - 1
        while (smaller := prev_smaller[current]) != _OPEN:
            group = group_ids[current]
            next_rank[group] = rank = next_rank[group] + 1
            order[rank], prev_smaller[current] = current, _OPEN
            current = smaller
    return np.array(order, np.int64)[1:]
