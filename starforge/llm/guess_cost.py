"""How many guesses a password would take, as the cheapest way to spell it.

A value is split into common words (a fixed list, and what the corpus uses
most if its words are given), dates, repeated characters, keyboard and
alphabet walks, and single characters tried by brute force. Each span costs
the logarithm of the guesses an attacker needs for it; dynamic programming
finds the split with the lowest sum. Placeholders such as ``changeme2024``
come out cheap, random keys expensive.
"""

from __future__ import annotations

import re
from math import log10

# Words that people and documentation put into passwords and placeholders.
WORDS = frozenset(
    """
    abc access account admin administrator alpha api apple auth baby backup banana batman beta blue change changeme
    charlie cheese client cloud code company computer correct custom data database default demo dev development donald
    dragon dummy example fake family flower football foo bar baz freedom friend green guest hello here home horse house
    hunter insert key letmein live local login love lovely main manager master me michael monkey mother music my mysql
    name new none null old orange pass password passwd pepper phone placeholder please princess prod production public
    purple qwerty random red replace root sample secret secure security server service shadow silver soccer something
    staple staging start string summer sunshine super superman system temp temporary test testing the this tiger token
    trust undefined user username value welcome winter word work world xxx yellow your
    """.split()
)

# Neighbouring keys in reading order; walks run along a row in either direction.
ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "01234567890", "!@#$%^&*()")
STEPS = frozenset(pair for row in ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False))

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")

# A word costs its place in the list, a date its day in about 120 years, a walk its first key.
WORD_COST, DATE_COST, YEAR_COST, WALK_COST = log10(len(WORDS)), log10(365 * 120), log10(120), log10(47)
KNOWN_WORDS = dict.fromkeys(WORDS, WORD_COST)


def word_costs(ranked: list[str]) -> dict[str, float]:
    """Costs of the fixed words, and of further words from the most to the least frequent."""
    return {word: log10(len(WORDS) + rank) for rank, word in enumerate(ranked, 1)} | KNOWN_WORDS


def character_cost(character: str) -> float:
    """Guesses for one character, by the kind of character it is."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _runs(value: str, linked) -> dict[int, int]:
    """Ends of the longest runs of linked neighbours by start, from three characters on."""
    runs, start = {}, 0
    for at in range(1, len(value) + 1):
        if at == len(value) or not linked(value[at - 1], value[at]):
            if at - start >= 3:
                runs[start] = at
            start = at
    return runs


def guess_cost(value: str, words: dict[str, float] = KNOWN_WORDS, longest: int = 24) -> float:
    """Base-10 logarithm of the guesses the cheapest split of ``value`` needs.

    ``words`` holds the cost of each lower-case word of up to ``longest`` letters.
    """
    low = value.lower()
    repeats = _runs(value, lambda a, b: a == b)
    walks = _runs(low, lambda a, b: (a, b) in STEPS)
    cost = [0.0] + [float("inf")] * len(value)
    for at, here in enumerate(cost[:-1]):
        here = cost[at]
        spans = [(at + 1, character_cost(value[at]))]
        if at in repeats:
            spans.append((repeats[at], character_cost(value[at]) + log10(repeats[at] - at)))
        if at in walks:
            spans.append((walks[at], WALK_COST + log10(walks[at] - at)))
        if found := DATE.match(value, at):
            spans.append((found.end(), DATE_COST if found.end() - at > 4 else YEAR_COST))
        for end in range(at + 2, min(at + longest, len(value)) + 1):
            if (known := words.get(low[at:end])) is not None:
                spans.append((end, known + (0.3 if value[at:end] != low[at:end] else 0)))
        for end, more in spans:
            cost[end] = min(cost[end], here + more)
    return cost[-1]
