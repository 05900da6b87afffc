"""Password strength estimation by minimum-cost segmentation into known patterns (based on Wheeler 2016).

Costs are measured in bits, the base-2 logarithm of the number of guesses, so segment costs are additive.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

# Words commonly found in passwords and placeholders, most likely first.
COMMON_WORDS = """
    password admin welcome login secret test pass user root guest default changeme letmein example sample dummy
    placeholder redacted hidden your here token key api access none null true false required optional string value
    master hello love iloveyou dragon monkey football baseball sunshine princess shadow superman summer winter spring
""".split()

# US keyboard rows, unshifted and shifted.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (y, x)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for y, row in enumerate(rows)
    for x, key in enumerate(row)
}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak digits and symbols back to letters.
_LEET_TABLE = str.maketrans("013457@$", "oieastas")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-./_]?){_MONTH}\1{_DAY}"
    rf"|{_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)"
    rf"|{_MONTH}([-./_]?){_DAY}\3(?:{_YEAR}|\d\d)"
    rf"|{_YEAR}",
    re.ASCII,
)
_NUM_YEARS = 200

MAX_PATTERN_LENGTH = 20
MIN_PATTERN_LENGTH = 3
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}?)\1+", re.DOTALL)
# Added per segment, because an attacker must also guess which pattern comes next.
SEGMENT_PENALTY_BITS = 1.0


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on its character class."""
    if character.isascii() and character.isalnum():
        return math.log2(
            10 if character.isdigit() else 26 if character.islower() else 52
        )
    return math.log2(33 if character.isascii() else 100)


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find the dictionary words, dates, repeats and keyboard walks in ``value``.

    ``ranks`` maps lowercase words to their 1-based rank.
    """
    return chain(
        _match_dictionary_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segments covering ``value``, using dynamic programming in time linear in its length."""
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value, ranks):
        matches_by_end[match.end].append(match)

    min_costs, backpointers = [0.0], []
    brute_force = Segment(0, 0, "brute_force", 0.0)
    for end, character in enumerate(value, 1):
        # The best brute-force span ending here either extends the previous one or starts at this character.
        if min_costs[-1] < min_costs[brute_force.start] + brute_force.bits:
            brute_force = Segment(end - 1, end - 1, "brute_force", 0.0)
        brute_force = brute_force._replace(
            end=end, bits=brute_force.bits + character_bits(character)
        )
        best_segment = min(
            [*matches_by_end[end], brute_force],
            key=lambda segment: min_costs[segment.start] + segment.bits,
        )
        min_costs.append(
            min_costs[best_segment.start] + best_segment.bits + SEGMENT_PENALTY_BITS
        )
        backpointers.append(best_segment)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end - 1])
        end = segments[-1].start
    return segments[::-1]


def estimate_guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    return sum(
        segment.bits + SEGMENT_PENALTY_BITS
        for segment in find_min_cost_segmentation(value, ranks)
    )


def iter_candidate_words(value: str) -> Iterator[str]:
    """Yield every normalised substring whose dictionary rank could affect the cost of ``value``."""
    for start in range(len(value)):
        for end in _candidate_ends(value, start):
            yield value[start:end].lower().translate(_LEET_TABLE)


def _candidate_ends(value: str, start: int) -> range:
    return range(
        start + MIN_PATTERN_LENGTH, min(start + MAX_PATTERN_LENGTH, len(value)) + 1
    )


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in _candidate_ends(value, start):
            word = value[start:end]
            lower = word.lower()
            normalised = lower.translate(_LEET_TABLE)
            if normalised in ranks:
                case_bits = (
                    0
                    if word == lower
                    else (
                        1 if word.isupper() or word == lower.capitalize() else len(word)
                    )
                )
                leet_bits = sum(
                    original != decoded for original, decoded in zip(lower, normalised)
                )
                yield Segment(
                    start,
                    end,
                    "word",
                    math.log2(ranks[normalised]) + case_bits + leet_bits,
                )


def _match_dates(value: str) -> Iterator[Segment]:
    for digit in re.finditer("[0-9]", value):
        start = digit.start()
        for end in range(start + 4, min(start + 10, len(value)) + 1, 2):
            if _DATE_PATTERN.fullmatch(value, start, end):
                num_days = 1 if end - start == 4 else 366
                num_separators = 1 if value[start:end].isdigit() else 4
                yield Segment(
                    start,
                    end,
                    "date",
                    math.log2(_NUM_YEARS * num_days * num_separators),
                )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        yield Segment(
            *match.span(),
            "repeat",
            estimate_guess_bits(match[1], ranks)
            + math.log2(len(match[0]) / len(match[1])),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(character) for character in value]
    moves = [
        prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in pairwise(positions)
    ]
    for start in (i for i, move in enumerate(moves) if move in _ADJACENT_KEY_OFFSETS):
        num_directions = 1
        for end in _candidate_ends(value, start):
            if moves[end - 2] not in _ADJACENT_KEY_OFFSETS:
                break
            num_directions += moves[end - 2] != moves[end - 3]
            num_shifted = sum(
                character in _SHIFTED_KEYS for character in value[start:end]
            )
            shift_bits = min(num_shifted, end - start - num_shifted + 1)
            guesses = (
                len(_KEY_POSITIONS)
                / 2
                * (end - start)
                * len(_ADJACENT_KEY_OFFSETS) ** num_directions
            )
            yield Segment(start, end, "keyboard_walk", math.log2(guesses) + shift_bits)
