"""Patience diff: find the blocks common to two sequences of lines."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index ranges in ``new`` of the blocks that align with a block in ``old``.

    Lines that are unique on both sides and appear in the same order are matched first as anchors.
    The gaps between anchors are then aligned the same way, after matching their common prefix
    and suffix.
    """
    matches: list[Match] = []
    pending_spans = [(range(len(old)), range(len(new)))]
    while pending_spans:
        old_span, new_span = pending_spans.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                matches
                and old_span
                and new_span
                and old[old_span[end]] == new[new_span[end]]
            ):
                matches.append((old_span[end], new_span[end]))
                old_span = old_span[rest]
                new_span = new_span[rest]
        if anchors := _longest_increasing_subsequence(
            _find_rarest_matches(
                _index_line_positions(old, old_span),
                _index_line_positions(new, new_span),
            )
        ):
            matches += anchors
            bounds = [
                (old_span.start - 1, new_span.start - 1),
                *anchors,
                (old_span.stop, new_span.stop),
            ]
            gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            pending_spans += filter(all, gaps)
    runs = groupby(
        enumerate(sorted(matches)),
        lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
    )
    run_positions = ([position for _, (_, position) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in run_positions]


def find_moved_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable], matched_positions: Container[int]
) -> Iterator[range]:
    """Yield reordered common blocks outside ``matched_positions``, which one alignment would miss.

    Each candidate span of ``new`` is aligned with a window of ``old`` around its rarest line.
    """
    positions = _index_line_positions(old, range(len(old)))
    adjacent_pairs = set(pairwise(old))
    spans: list[range] = []
    for i, line in enumerate(new):
        if line in positions and i not in matched_positions:
            extends_span = (
                spans and spans[-1].stop == i and (new[i - 1], line) in adjacent_pairs
            )
            spans.append(range(spans.pop().start if extends_span else i, i + 1))
    for span in spans:
        lines = new[span.start : span.stop]
        anchor = min((positions[line] for line in lines), key=len)[0]
        window = old[max(0, anchor - len(lines)) : anchor + len(lines)]
        yield from (
            span[block.start : block.stop]
            for block in find_common_blocks(window, lines)
        )


def _index_line_positions(
    lines: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[lines[position]].append(position)
    return positions


def _find_rarest_matches(
    old: dict[Hashable, list[int]], new: dict[Hashable, list[int]]
) -> list[Match]:
    """Match unique common lines, or else the least frequent ones, pairing occurrences in order."""
    frequencies = {
        line: len(old[line]) + len(new[line]) for line in old.keys() & new.keys()
    }
    min_frequency = min(frequencies.values(), default=0)
    rarest = (line for line, count in frequencies.items() if count == min_frequency)
    return sorted(match for line in rarest for match in zip(old[line], new[line]))


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches increasing on both sides, by patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
