"""Pure-Python reference implementations of the operators. Texts must be in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

Texts = Sequence[str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, length: int) -> list[Sequence]:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def _mark_covered(items: Sequence, length: int, repeated_windows: set) -> list[bool]:
    mask = [False] * len(items)
    for start, window in enumerate(windows(items, length)):
        if window in repeated_windows:
            mask[start : start + length] = [True] * length
    return mask


def repeated_words(texts: Texts, length: int) -> list[list[bool]]:
    """Flag each word covered by a window that also occurs in an earlier text."""
    seen, masks = set(), []
    for tokens in (tuple(words(text)) for text in texts):
        masks.append(_mark_covered(tokens, length, seen))
        seen.update(windows(tokens, length))
    return masks


def repeated_bytes(texts: Texts, length: int) -> list[list[bool]]:
    """Flag each byte covered by a window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for window in windows(data, length))
    repeated_windows = {window for window, count in counts.items() if count > 1}
    return [_mark_covered(data, length, repeated_windows) for data in encoded]


def shingles(text: str | None) -> set:
    tokens = tuple(words(lower(text)))
    return set(windows(tokens, min(len(tokens), 5))) if tokens else set()


def near_duplicate_representatives(
    texts: Texts, threshold_percent: int = 75
) -> list[int]:
    """Return the lowest index in each text's connected component of the Jaccard similarity graph."""
    shingle_sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return roots


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_windows = {
        window for window, count in Counter(windows(tokens, 5)).items() if count > 1
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        sum(_mark_covered(tokens, 5, repeated_windows)),
    )
