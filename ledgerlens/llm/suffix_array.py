"""Suffix sorting in linear time by groups of suffixes that share their Lyndon prefix."""


def suffix_array(symbols: list[int]) -> list[int]:
    """Positions of all suffixes of ``symbols`` in sorted order.

    The last symbol must be the smallest and occur once. Suffixes start in groups by first
    symbol. Groups are then taken from the highest down: each member points to the nearest
    position before it whose group is lower, and positions that are pointed at move up into a
    group of their own, the more often the higher. At the end a group's members share their
    Lyndon prefix, and what follows it decides their order. That is known when suffixes are put
    down from the smallest up, each placing those whose prefix ends where it begins.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n
    group = [0] * n
    size = [0] * (n + 1)
    start = 0
    for at, suffix in enumerate(order):
        place[suffix] = at
        if symbols[suffix] != symbols[order[start]]:
            start = at
        group[suffix] = start
        size[start] += 1

    before = [-1] * n
    high = n
    while high:
        start = group[order[high - 1]]
        pointed: dict[int, int] = {}
        # From left to right, every pointer that the search follows is already set.
        for suffix in sorted(order[start:high]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= start:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                pointed[lower] = pointed.get(lower, 0) + 1
        high = start
        if len(pointed) > 1 and len(set(pointed.values())) > 1:
            by_count: dict[int, list[int]] = {}
            for suffix, times in pointed.items():
                by_count.setdefault(times, []).append(suffix)
            levels = [by_count[times] for times in sorted(by_count, reverse=True)]
        else:
            levels = [list(pointed)]
        for level in levels:
            for suffix in level:
                own = group[suffix]
                size[own] -= 1
                last = own + size[own]
                other, at = order[last], place[suffix]
                order[at], place[other] = other, at
                order[last], place[suffix] = suffix, last
            for suffix in level:
                own = group[suffix]
                new = own + size[own] if own + size[own] <= place[suffix] else own
                group[suffix] = new
            for suffix in level:
                size[group[suffix]] += 1

    free = list(range(n))
    done = [False] * n
    out = [0] * n
    out[0] = n - 1
    done[n - 1] = True
    for at in range(n):
        suffix = out[at] - 1
        while suffix >= 0 and not done[suffix]:
            own = group[suffix]
            out[free[own]] = suffix
            free[own] += 1
            done[suffix] = True
            suffix = before[suffix]
    return out
