"""Plain-Python versions of the corpus operators' results, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MATCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    inside = {i + j for i, r in enumerate(runs) if r in often for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, rank, end, kind) of e-mail and IP addresses, card and phone numbers."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def leaked(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    """n_words, n_hit and the ids of items with a window of 10 words in the text."""
    words = MATCH_WORD.findall((text or "").translate(UPPER))
    places: dict[tuple, list[int]] = {}
    for n in range(1, 11):
        for i in range(len(words) - n + 1):
            places.setdefault(tuple(words[i : i + n]), []).append(i)
    hit, ids = set(), set()
    for item, content in items:
        own = MATCH_WORD.findall((content or "").translate(UPPER))
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in places.get(tuple(own[i : i + n]), []):
                hit.update(range(at, at + n))
                ids.add(str(item))
    return len(words), len(hit), sorted(ids)


def simhash(text: str | None) -> int:
    words = WORD.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], most: int) -> dict[int, int]:
    """Smallest id among those that each id reaches through fingerprints within `most` bits."""
    root = {i: i for i in prints}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in prints}


def targets(sizes: list[int], weights: list[float], ratio: float, most: float = 2) -> list[float]:
    """Shares by weight, each at most `most` times its size, the excess shared again until none is above."""
    whole, full = sum(sizes) * ratio, set()
    while True:
        rest = whole - sum(most * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        share = [most * s if i in full else rest * weights[i] / free for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if share[i] > most * s + 1e-9}
        if not above:
            return share
        full |= above
