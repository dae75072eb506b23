"""Plain versions of the operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(UPPER, UPPER.lower())


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def without_repeated_lines(rows, min_docs, min_chars):
    """(id, lines, kept lines) per row."""
    def key(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    rank = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == rank(i)]
        out.append((i, lines, kept))
    return out


def without_repeats(rows, size):
    """(id, kept bytes, bytes, removed bytes, removed runs) per row."""
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), runs))
    return out


def near_duplicate_groups(rows, size, percent):
    """(id, shingles, smallest id of the group, kept) per row; ids must not be NULL."""
    sets = []
    for _, text in rows:
        words = WORD.findall(ascii_lower(text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group):
        lowest[g] = min(doc_id, lowest.get(g, doc_id))
    return [(doc_id, len(s), lowest[g], doc_id == lowest[g]) for (doc_id, _), s, g in zip(rows, sets, group)]


def text_statistics(text):
    """Words, characters in words, symbols, repeated lines, words in repeated 8-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))
