"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Tile ``pattern`` with matches from ``text``, longest first, with no overlap in either.

    Ties are broken by position in the text, then position in the pattern. ``None`` never matches.
    The search length starts high and is halved whenever no match is found.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(len(pattern), min_length)
    while True:
        if tile := _find_longest_match(pattern, text, search_length):
            tiles.append(tile)
            for tokens, start in (
                (pattern, tile.pattern_start),
                (text, tile.text_start),
            ):
                tokens[start : start + tile.length] = [None] * tile.length
        elif (
            search_length > min_length
            and pattern.count(None) <= len(pattern) - min_length
        ):
            search_length = max(search_length // 2, min_length)
        else:
            return tiles


def _find_longest_match(pattern: list, text: list, search_length: int) -> Tile | None:
    starts_by_hash = defaultdict(list)
    for pattern_start, fingerprint in _rolling_hashes(pattern, search_length):
        starts_by_hash[fingerprint].append(pattern_start)
    best = Tile(0, 0, search_length - 1)
    for text_start, fingerprint in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(fingerprint, ()):
            if _tokens_match(
                pattern, pattern_start + best.length, text, text_start + best.length
            ):
                length = 0
                while _tokens_match(
                    pattern, pattern_start + length, text, text_start + length
                ):
                    length += 1
                best = (
                    Tile(pattern_start, text_start, length)
                    if length > best.length
                    else best
                )
    return best if best.length >= search_length else None


def _tokens_match(pattern: list, i: int, text: list, j: int) -> bool:
    return (
        i < len(pattern)
        and j < len(text)
        and pattern[i] is not None
        and pattern[i] == text[j]
    )


def _rolling_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    fingerprint = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[i - width] if run_length > width else 0
        fingerprint = (
            fingerprint * _BASE + token - outgoing_token * base_power
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, fingerprint
