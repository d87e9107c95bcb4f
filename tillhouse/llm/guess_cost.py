"""Estimate how many guesses an attacker who knows common password patterns needs to find a value.

The value is segmented, at minimum total cost, into dictionary words, dates, repeats, keyboard walks
and brute-force spans (following Wheeler, 2016). Costs are in bits: log2 of the number of guesses.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from math import inf, log2
from typing import NamedTuple

MAX_WORD_LENGTH = 24

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = """
password 123456 secret admin test changeme example qwerty letmein welcome default token key api your my
here none null true false undefined required optional redacted hidden dummy sample placeholder insert
enter replace change new old user root guest login master pass passwd access string value todo empty
foo bar hello monkey dragon iloveyou sunshine princess football baseball shadow superman trustno1
summer winter spring autumn
""".split()

# Digits and symbols commonly substituted for letters (leetspeak).
_LEET_SUBSTITUTIONS = str.maketrans(
    {
        "0": "o",
        "1": "i",
        "3": "e",
        "4": "a",
        "5": "s",
        "7": "t",
        "!": "i",
        "$": "s",
        "@": "a",
    }
)

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, variants in enumerate(_KEYBOARD_ROWS)
    for keys in variants
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERN = re.compile(
    "|".join([r"(?:19|20)\d\d", *map("[-./]?".join, _DATE_ORDERS)]), re.ASCII
)

# Cost of guessing the pattern type, added once per match.
MATCH_PENALTY_BITS = 1.0
_MAX_PERIOD = 16
_MIN_WALK_LENGTH = 3

# Costs are capped here because this many guesses is already infeasible.
UNGUESSABLE_BITS = 128.0
_MAX_SCORED_REPEATS = 64
_LONG_REPEAT_PATTERN = re.compile(
    rf"((.{{1,{_MAX_PERIOD}}}?)\2{{{_MAX_SCORED_REPEATS}}})\2++", re.DOTALL
)


class PatternMatch(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def brute_force_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26 if character.isalpha() else 4 if character in " _-." else 30)


def _get_adjacent_step(previous: str, current: str) -> tuple | None:
    """Return the offset between two characters if adjacent in the alphabet or on the keyboard, else None."""
    if (
        previous.isalpha()
        and current.isalpha()
        and abs(ord(current) - ord(previous)) == 1
    ):
        return 0, ord(current) - ord(previous)
    if previous in _KEY_POSITIONS and current in _KEY_POSITIONS:
        step = (
            _KEY_POSITIONS[current][0] - _KEY_POSITIONS[previous][0],
            _KEY_POSITIONS[current][1] - _KEY_POSITIONS[previous][1],
        )
        return step if step in _ADJACENT_KEY_OFFSETS else None
    return None


def _match_walks(value: str, end: int) -> Iterator[PatternMatch]:
    """Yield walks ending at `end`, scored by starting key, length, and each turn's position and direction."""
    turns, direction = 0, None
    for start in range(end - 2, max(end - MAX_WORD_LENGTH, 0) - 1, -1):
        if (step := _get_adjacent_step(value[start], value[start + 1])) is None:
            return
        turns = turns + (step != direction)
        direction = step
        length = end - start
        if length >= _MIN_WALK_LENGTH:
            yield PatternMatch(
                "walk",
                start,
                end,
                log2(len(_KEY_POSITIONS) / 2)
                + turns * log2(len(_ADJACENT_KEY_OFFSETS) * length),
            )


def _match_dates(value: str, end: int) -> Iterator[PatternMatch]:
    for length in (4, 6, 8, 10) if value[end - 1].isdigit() else ():
        if length <= end and _DATE_PATTERN.fullmatch(value, end - length, end):
            yield PatternMatch(
                "date", end - length, end, log2(200 if length == 4 else 200 * 365)
            )


class GuessCostEstimator:
    """Estimates guess cost using `COMMON_WORDS` plus optional lowercase words, most likely first."""

    def __init__(self, ranked_words: Iterable[str] = ()):
        words = dict.fromkeys([*COMMON_WORDS, *ranked_words])
        self._ranks = {word: rank for rank, word in enumerate(words, 1)}
        self._endings = {word[-3:] for word in words}

    def _words(self, value: str, end: int) -> Iterator[PatternMatch]:
        """Yield dictionary matches ending at `end`, scored by rank plus leetspeak and capitalization penalties."""
        window = value[max(end - MAX_WORD_LENGTH, 0) : end]
        lowercase = window.lower()
        for variant in dict.fromkeys(
            [lowercase, lowercase.translate(_LEET_SUBSTITUTIONS)]
        ):
            for length in range(
                2,
                min(
                    len(window), MAX_WORD_LENGTH if variant[-3:] in self._endings else 2
                )
                + 1,
            ):
                if rank := self._ranks.get(variant[-length:]):
                    word = window[-length:]
                    case_bits = (
                        1
                        if word.isupper() or word.istitle()
                        else 2 * sum(map(str.isupper, word))
                    )
                    leet_bits = sum(
                        map(str.__ne__, lowercase[-length:], variant[-length:])
                    )
                    yield PatternMatch(
                        "word", end - length, end, log2(rank) + case_bits + leet_bits
                    )

    def patterns(self, value: str) -> Iterator[list[PatternMatch]]:
        """Yield the matches ending at each position. The number of matches per position is bounded."""
        repeat_lengths = [0] * (_MAX_PERIOD + 1)
        for end, character in enumerate(value, 1):
            matches = [
                *self._words(value, end),
                *_match_dates(value, end),
                *_match_walks(value, end),
            ]
            for period in range(1, min(end, _MAX_PERIOD + 1)):
                length = repeat_lengths[period] = (
                    repeat_lengths[period] + 1
                    if character == value[end - 1 - period]
                    else 0
                )
                if length >= max(period, 2):
                    matches.append(
                        PatternMatch("repeat", end - length, end, log2(period * length))
                    )
            yield matches

    def _prefixes(self, value: str) -> Iterator[tuple[float, PatternMatch]]:
        """Yield the cost and final match of the minimum-cost segmentation of each prefix."""
        prefix_costs = [0.0]
        brute_force_cost = inf
        brute_force_start = 0
        for end, matches in enumerate(self.patterns(value), 1):
            # Extend the current brute-force span, or start a new one after the best segmentation so far.
            if prefix_costs[-1] < brute_force_cost:
                brute_force_cost = prefix_costs[-1]
                brute_force_start = end - 1
            brute_force_cost += brute_force_bits(value[end - 1])
            brute_force_match = PatternMatch(
                "brute_force",
                brute_force_start,
                end,
                brute_force_cost - prefix_costs[brute_force_start],
            )
            best_match = min(
                [brute_force_match, *matches],
                key=lambda match: prefix_costs[match.start] + match.bits,
            )
            prefix_costs.append(
                prefix_costs[best_match.start] + best_match.bits + MATCH_PENALTY_BITS
            )
            yield prefix_costs[-1], best_match

    def cheapest_split(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of `value` in linear time."""
        last_matches = [match for _, match in self._prefixes(value)]
        segmentation = []
        end = len(value)
        while end:
            segmentation.append(last_matches[end - 1])
            end = segmentation[-1].start
        return segmentation[::-1]

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost, capped at `UNGUESSABLE_BITS`. Fast even on megabyte inputs.

        A run with n times as many repeats costs log2(n) more bits, so long runs are truncated and the
        difference is added back. Early exit is safe because any match longer than `MAX_WORD_LENGTH`
        costs less when truncated, so the minimum over that many consecutive prefixes is a lower bound
        on the total cost.
        """
        extra_repeat_bits = sum(
            log2(len(run[0]) / len(run[1]))
            for run in _LONG_REPEAT_PATTERN.finditer(value)
        )
        recent_costs = deque([0.0], MAX_WORD_LENGTH)
        for cost, _ in self._prefixes(_LONG_REPEAT_PATTERN.sub(r"\1", value)):
            recent_costs.append(cost)
            if min(recent_costs) >= UNGUESSABLE_BITS:
                break
        return min(recent_costs[-1] + extra_repeat_bits, UNGUESSABLE_BITS)
