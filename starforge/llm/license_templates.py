"""License wordings as marked-up templates, and the token automata they compile to.

In a template, ``[ ... ]`` marks wording that may be left out, ``{n}`` a place
where up to n words of one's own may stand, and everything else must occur
word for word. A template accepts a run of words if its automaton gets from
the first word to the end.
"""

from __future__ import annotations

import re

# Standard wordings, by the label reported when one is found. Punctuation and case don't matter.
TEMPLATES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED""",
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. [[3.] Neither the name of {12} nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.]
        THIS SOFTWARE IS PROVIDED BY {12} "AS IS" """,
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-text": """
        This {4} is free software[:] you can redistribute it and/or modify it under the terms of the GNU [Lesser]
        [Affero] General Public License as published by the Free Software Foundation""",
    "gpl-3.0": "licensed under the [terms of the] GNU General Public License, version 3",
    "gpl-2.0": "licensed under the [terms of the] GNU General Public License, version 2",
    "mit": "released under the [terms of the] MIT License",
    "cc-by-nc-4.0": "licensed under [a] [the] CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under [a] [the] CC BY-SA 4.0",
    "cc-by-4.0": "licensed under [a] [the] CC BY 4.0",
    "spdx": "SPDX-License-Identifier: {1}",
}

# Everything but digits, letters and non-ASCII characters separates words; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, lower case for A-Z only."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """A template as states with edges: on a word, on any word, or without one."""

    def __init__(self, template: str):
        self.on_word: list[bytes | None] = []  # state -> the word leading to the next state
        self.on_any: list[bool] = []  # state -> whether any word leads to the next state
        self.skips: list[list[int]] = [[]]  # state -> states reached without a word
        opened: list[int] = []
        for mark in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
            if mark == "[":
                opened.append(len(self.on_word))
            elif mark == "]":
                self.skips[opened.pop()].append(len(self.on_word))
            elif mark[0] == "{":
                first, many = len(self.on_word), int(mark[1:-1])
                for _ in range(many):
                    self._step(None)
                for state in range(first + 1, first + many):
                    self.skips[state].append(first + many)
            else:
                for word in words_of(mark):
                    self._step(word)
        self.end = len(self.on_word)
        self.first = self.on_word[0]

    def _step(self, word: bytes | None) -> None:
        self.on_word.append(word)
        self.on_any.append(word is None)
        self.skips.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands at ``start``."""
        states, at = self._reach({0}), start
        while states and self.end not in states:
            if at == len(words):
                return False
            word = words[at]
            states = self._reach({s + 1 for s in states if self.on_any[s] or self.on_word[s] == word})
            at += 1
        return self.end in states


def compile_templates(templates: dict[str, str] = TEMPLATES) -> dict[bytes, list[tuple[str, TemplateAutomaton]]]:
    """Automata by the word they start with; a template must start with a fixed word."""
    compiled: dict[bytes, list[tuple[str, TemplateAutomaton]]] = {}
    for label, template in templates.items():
        automaton = TemplateAutomaton(template)
        if automaton.first is None or automaton.skips[0]:
            raise ValueError(f"template {label!r} must start with mandatory wording")
        compiled.setdefault(automaton.first, []).append((label, automaton))
    return compiled
