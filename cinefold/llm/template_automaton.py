"""Word-level automata compiled from license templates in SPDX License List markup."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cinefold.llm.words import ALPHANUMERIC

_MAX_CACHED_STATES = 20_000

_TAG_PATTERN = re.compile(r'(<<(?:"[^"]*"|[^">])*>>)')
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="([^"]*)"')
_LITERAL_CHOICES_PATTERN = re.compile(r"[\w |-]+")


class _Fragment(NamedTuple):
    """A compiled part of a template: whether it is optional, and its first and last state sets."""

    optional: bool
    first: int
    last: int


_EMPTY_FRAGMENT = _Fragment(True, 0, 0)


class TemplateAutomaton:
    """A position automaton (Glushkov, 1961) for multiple templates, with state sets as bitmasks.

    ``<<beginOptional>>...<<endOptional>>`` marks an optional region and may be nested.
    ``<<var;match="a b|c">>`` matches one of the listed alternatives, and any other ``<<var;...>>``
    matches any number of words. All other text is mandatory and must match word for word, ignoring
    case, punctuation and whitespace.
    """

    def __init__(self, markups: Sequence[str]):
        self._follow: list[int] = []
        self._states_of: dict[str | None, int] = {None: 0}
        templates, self._states_in = [], []
        for markup in markups:
            first_state = 1 << len(self._follow)
            templates.append(self._template(markup))
            self._states_in.append((1 << len(self._follow)) - first_state)
        wildcards = self._states_of.pop(None)

        self.vocabulary = list(self._states_of)
        self._fitting = [
            *(states | wildcards for states in self._states_of.values()),
            wildcards,
        ]
        self._start = sum(template.first for template in templates) & ~wildcards
        self._template_ending_in = {
            state: template_idx
            for template_idx, template in enumerate(templates)
            for state in _iter_states(template.last & ~wildcards)
        }
        self._final = sum(1 << state for state in self._template_ending_in)
        self._successors: dict[int, int] = {}
        self._openings = np.array(
            [self._next_words(self._start & mask) for mask in self._fitting]
        )

    def possible_starts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the start positions whose first two tokens match the beginning of a template.

        A token is a word's index in ``vocabulary``, or ``len(vocabulary)`` for an unknown word.
        """
        positions = np.flatnonzero(self._openings.any(axis=1)[tokens])
        return positions[
            self._openings[tokens[positions], tokens.take(positions + 1, mode="clip")]
        ]

    def matches(
        self, tokens: np.ndarray, starts: Iterable[int], stop: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template index, start, end)`` matches from ascending ``starts`` up to ``stop``.

        Matching is non-greedy, and only the first of a template's overlapping matches is reported.
        Each state is visited at most once per position, so unterminated regions cost a single pass
        in total.
        """
        visited: dict[int, int] = {}
        match_ends: dict[int, int] = {}
        for start in starts:
            blocked_states = sum(
                self._states_in[idx] for idx, end in match_ends.items() if end > start
            )
            candidates = self._start & ~blocked_states
            for pos in range(start, stop):
                states = candidates & self._fitting[tokens[pos]] & ~visited.get(pos, 0)
                if not states:
                    break
                visited[pos] = visited.get(pos, 0) | states
                matched_templates = map(
                    self._template_ending_in.get, _iter_states(states & self._final)
                )
                for template_idx in dict.fromkeys(matched_templates):
                    match_ends[template_idx] = pos + 1
                    states &= ~self._states_in[template_idx]
                    yield template_idx, start, pos + 1
                candidates = self._after(states)

    def _after(self, states: int) -> int:
        if states not in self._successors:
            if len(self._successors) >= _MAX_CACHED_STATES:
                self._successors.clear()
            next_states = 0
            for state in _iter_states(states):
                next_states |= self._follow[state]
            self._successors[states] = next_states
        return self._successors[states]

    def _next_words(self, states: int) -> list[bool]:
        return [
            bool(states & self._final or self._after(states) & mask)
            for mask in self._fitting
        ]

    def _template(self, markup: str) -> _Fragment:
        regions = [_EMPTY_FRAGMENT]
        for part in _TAG_PATTERN.split(markup):
            if part.startswith("<<beginOptional"):
                regions.append(_EMPTY_FRAGMENT)
                continue
            if part.startswith("<<endOptional") and len(regions) > 1:
                fragment = regions.pop()._replace(optional=True)
            elif part.startswith("<<var"):
                fragment = self._replaceable(dict(_ATTRIBUTE_PATTERN.findall(part)))
            elif part.startswith("<<"):
                raise ValueError(f"Unexpected tag {part}")
            else:
                fragment = self._wording(_words(part))
            regions[-1] = self._then(regions[-1], fragment)
        if len(regions) > 1 or regions[0].optional:
            raise ValueError(
                f"A template needs closed regions and mandatory words: {markup[:60]}"
            )
        return regions[0]

    def _replaceable(self, attributes: dict[str, str]) -> _Fragment:
        if _LITERAL_CHOICES_PATTERN.fullmatch(pattern := attributes.get("match", "")):
            choices = [self._wording(_words(choice)) for choice in pattern.split("|")]
            optional, first, last = zip(*choices)
            return _Fragment(any(optional), sum(first), sum(last))
        # A wildcard with a self-loop consumes words until the next literal matches.
        wildcard = self._wording([None])
        return self._then(wildcard, wildcard)._replace(optional=True)

    def _wording(self, words: Sequence[str | None]) -> _Fragment:
        """Build a chain of new states, one per word; ``None`` matches any word."""
        chain = _EMPTY_FRAGMENT
        for word in words:
            state = 1 << len(self._follow)
            self._follow.append(0)
            self._states_of[word] = self._states_of.get(word, 0) | state
            chain = self._then(chain, _Fragment(False, state, state))
        return chain

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for state in _iter_states(head.last):
            self._follow[state] |= tail.first
        return _Fragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )


def _words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().translate(ALPHANUMERIC).split()]


def _iter_states(states: int) -> Iterator[int]:
    while states:
        yield (highest_bit := states.bit_length() - 1)
        states ^= 1 << highest_bit
