"""Suffix sorting by groups with the same Lyndon prefix.

The suffixes with the same longest Lyndon prefix form a group.  Groups are found from the
greatest down: a finished group extends the word of each suffix right before it, which its
``smaller`` pointer leads to, and these move to new groups above their old ones.  A
suffix is its group's word followed by a smaller suffix, so going up through the order
once puts every group's members in theirs.  Each suffix moves at most
once for each suffix that points to it: the time is linear, without recursion and renaming.
"""

from __future__ import annotations


def lyndon_groups(letters: list[int]) -> tuple[list[int], list[int], list[int]]:
    """For each suffix its group and the nearest one before it with a lesser group (or -1); each group's first place."""
    n, alphabet = len(letters), sorted(set(letters))
    number = {letter: g for g, letter in enumerate(alphabet)}
    group = [number[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in alphabet]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(alphabet) - 1)), [*range(1, len(alphabet)), -1]
    hop, smaller = list(range(-1, n - 1)), [-1] * n
    done = bytearray(n + 1)  # one more, for the pointer -1 of the first
    sizes: list[tuple[int, int]] = []
    g = len(alphabet) - 1
    while g >= 0:
        here = [i for i in members[g] if group[i] == g]
        members[g] = []
        for i in here:
            done[i] = 1
        times: dict[int, int] = {}
        for i in here:
            j = hop[i]
            while done[j]:
                j = hop[j]
            hop[i] = smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        # A word followed by this one twice is greater than by this one once.
        longer: dict[tuple[int, int], list[int]] = {}
        for j, t in times.items():
            longer.setdefault((t, group[j]), []).append(j)
        for t, old in sorted(longer, reverse=True):
            new, next_ = len(members), above[old]
            members.append(longer[t, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(next_)
            above[old] = new
            if next_ >= 0:
                below[next_] = new
        sizes.append((g, len(here)))
        g = below[g]
    first, place = [0] * len(members), 0
    for g, size in reversed(sizes):
        first[g] = place
        place += size
    return group, smaller, first


def suffix_array(letters: list[int], ends: list[int]) -> list[int]:
    """Starts of all suffixes of ``letters`` in order.

    Several texts may lie one after another.  ``ends`` are the places of their end marks:
    letters less than all others and unlike each other, one of them at the very end.
    """
    group, smaller, free = lyndon_groups(letters)
    order, placed = [0] * len(letters), bytearray(len(letters) + 1)
    placed[-1] = 1
    for i in ends:
        order[free[group[i]]] = i
        placed[i] = 1
    for next_ in order:
        i = next_ - 1
        while not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order
