"""Counts of words, symbols and repeats over one text."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: ASCII white space; every other character belongs to a word
SPACES = b" \t\n\x0b\x0c\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``window`` words that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    first: dict[bytes, int] = {}
    ids = np.array(list(map(first.setdefault, words, range(len(words)))), np.uint64)
    if len(first) == len(words):
        return 0
    ids = (ids + np.uint64(1)) * _MIX
    ids ^= ids >> np.uint64(29)
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + n]
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(keys, twice)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbol characters, repeated lines, words in repeated windows)."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, repeated_lines(raw), repeated_words(words)
