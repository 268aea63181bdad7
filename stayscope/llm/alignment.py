"""Alignment of two short word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

Pair = tuple[int, int]


def _unique_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence of ``pairs`` increasing in the second item (patience sorting)."""
    pile_tops: list[int] = []
    nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both.

    Words that occur exactly once in each sequence are candidate anchors, and their longest
    increasing subsequence is kept. Gaps between anchors are aligned the same way, since more words
    are unique within a gap. Each gap's common prefix and suffix are matched first, which also
    handles repeated words.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, tmpl_start, tmpl_end = gaps.pop()
        while (
            start < end
            and tmpl_start < tmpl_end
            and text[start] == template[tmpl_start]
        ):
            pairs.append((start, tmpl_start))
            start, tmpl_start = start + 1, tmpl_start + 1
        while (
            start < end
            and tmpl_start < tmpl_end
            and text[end - 1] == template[tmpl_end - 1]
        ):
            end, tmpl_end = end - 1, tmpl_end - 1
            pairs.append((end, tmpl_end))
        tmpl_index = _unique_positions(template, tmpl_start, tmpl_end)
        text_index = _unique_positions(text, start, end)
        matches = [
            (i, tmpl_index[word])
            for word, i in text_index.items()
            if word in tmpl_index
        ]
        if anchors := longest_increasing_subsequence(matches):
            pairs += anchors
            gap_bounds = pairwise(
                [(start - 1, tmpl_start - 1), *anchors, (end, tmpl_end)]
            )
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1]) for low, high in gap_bounds
            ]
    return sorted(pairs)
