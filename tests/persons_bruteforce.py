"""Persons among customer rows, found by comparing all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict


def _near(a: str, b: str) -> bool:
    """Whether at most one character is added, missing or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def persons(rows) -> list[tuple[int, int, int]]:
    """(customer_id, smallest key of the person, keys of the person) from rows of customers."""
    plain = {(r[0], *[(v or "").strip(" ").lower() for v in r[1:5]]) for r in rows if r[0] is not None}
    root = {r[0]: r[0] for r in plain}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    by_mail, by_place = defaultdict(list), defaultdict(list)
    for key, name, mail, city, state in plain:
        if mail:
            by_mail[mail].append(key)
        if name and city and state:
            by_place[city, state].append((key, name))
    pairs = [(keys[0], other) for keys in by_mail.values() for other in keys]
    pairs += [(a, b) for group in by_place.values() for a, x in group for b, y in group if _near(x, y)]
    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    sizes = Counter(map(find, root))
    return sorted((key, find(key), sizes[find(key)]) for key in root)
