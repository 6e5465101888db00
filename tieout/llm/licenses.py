"""License detection by template matching.

A template consists of mandatory text and two kinds of regions, using SPDX license list markup:

- `<<beginOptional>>` ... `<<endOptional>>` can be omitted entirely and can contain nested regions.
- `<<var;name="holder";match=".+">>` is replaceable text. If `match` lists literal alternatives,
  as in `"Software|Materials"`, one of them must match. Otherwise the region is a wildcard that
  matches any number of words, unless `match` sets a character limit, as in `".{0,20}"`.

All templates are compiled into a single word-level NFA. ASCII case, punctuation and line breaks
are ignored, but changing any mandatory word prevents a match.
"""

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.llm.license_templates import TEMPLATES, Template
from tieout.llm.texts import apply_text_udf, plain_words

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_LITERAL_CHOICES_PATTERN = re.compile(r';match="([\w |-]+)"')
_MAX_LENGTH_PATTERN = re.compile(r';match="\.\{(?:\d*,)?(\d+)\}\??"')
_ANY_WORD = b""
_START_STATE = 0
_MATCHES_SCHEMA = """array<struct<
    first_word long, end_word long, label string, template_no int, mandatory_words int>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_replaced_words: int | None = None,
) -> DataFrame:
    """Add a `licenses` column with the text's `n_words` and its `matches`, sorted by position.

    Each match has a zero-based `first_word`, an exclusive `end_word`, and its template's `label`,
    index (`template_no`) and `mandatory_words` count. Matches of one template are leftmost-longest
    and non-overlapping; if several templates match the same words, all are reported. Unbounded
    wildcards are non-greedy, so two consecutive licenses produce two matches. If set,
    `max_replaced_words` limits the length of every wildcard.

    Each row, including duplicates, is scanned independently and in full. Null and empty texts have
    no words and no matches. An existing `licenses` column is overwritten, other columns pass
    through, and empty input produces empty output.
    """
    automaton = _WordAutomaton(templates, max_replaced_words)

    def scan(texts: list[bytes]) -> list[tuple]:
        return [
            (len(words), sorted(automaton.matches(words)))
            for words in map(plain_words, texts)
        ]

    licenses_col = apply_text_udf(
        scan, f"n_words long, matches {_MATCHES_SCHEMA}", "text"
    )
    return docs.withColumn("licenses", licenses_col)


class _WildcardBounds(NamedTuple):
    """Length limits of a wildcard, infinite if unset. Words are measured joined by one space."""

    max_words: float
    max_characters: float

    @property
    def unbounded(self) -> bool:
        return self.max_words == self.max_characters == math.inf

    def holds(self, words: list[bytes], start: int, end: int) -> bool:
        return end - start <= self.max_words and (
            self.max_characters == math.inf
            or len(b" ".join(words[start:end]).decode(errors="replace"))
            <= self.max_characters
        )


class _WordAutomaton:
    """An NFA with one state per template word and one self-looping state per wildcard. Compilation
    tracks the states reachable after the markup parsed so far, which avoids epsilon transitions.
    """

    def __init__(self, templates: Sequence[Template], max_replaced_words: int | None):
        self._max_replaced_words = (
            math.inf if max_replaced_words is None else max_replaced_words
        )
        self._moves: list[dict[bytes, list[int]]] = [{}]
        self._fewest_words = [0]
        self._free: dict[int, _WildcardBounds] = {}
        self._unbounded: dict[tuple, list[int]] = {}
        self._accepted: dict[int, tuple[str, int, int]] = {}
        for template_no, (label, markup) in enumerate(templates):
            first_state = len(self._moves)
            final_states = self._add_markup(markup) - self._free.keys()
            if _START_STATE in final_states:
                raise ValueError(f"The template {label} has no mandatory wording")
            template = (
                label,
                template_no,
                min(self._fewest_words[state] for state in final_states),
            )
            self._accepted |= dict.fromkeys(final_states, template)
            self._unbounded[template] = [
                state
                for state, bounds in self._free.items()
                if state >= first_state and bounds.unbounded
            ]

    def matches(self, words: list[bytes]) -> Iterator[tuple]:
        """Yield (start, end, label, template index, mandatory word count) for each match."""
        last_match_ends = defaultdict(int)
        failed_from = {}
        can_start_match = map(self._moves[_START_STATE].__contains__, words)
        for start in itertools.compress(itertools.count(), can_start_match):
            overlapping = (
                template for template, end in last_match_ends.items() if start < end
            )
            excluded = {
                state for template in overlapping for state in self._unbounded[template]
            }
            for template, end in self._run(words, start, excluded, failed_from).items():
                if start >= last_match_ends[template]:
                    last_match_ends[template] = end
                    yield start, end, *template

    def _run(
        self,
        words: list[bytes],
        pos: int,
        excluded: set[int],
        failed_from: dict[int, int],
    ) -> dict[tuple, int]:
        """Return the end of each template match starting at `pos`, skipping `excluded` wildcards.

        `failed_from` memoizes the position from which a wildcard stayed open to the end of the
        text. Both arguments avoid rescanning the text for every occurrence of a license prefix.
        """
        states, match_ends, open_wildcards = {_START_STATE}, {}, {}
        while states and pos < len(words):
            next_states = set()
            for state in states:
                transitions = self._moves[state]
                next_states.update(transitions.get(words[pos], ()))
                for wildcard in transitions.get(_ANY_WORD, ()):
                    if wildcard not in excluded and pos < failed_from.get(
                        wildcard, math.inf
                    ):
                        open_wildcards[wildcard] = pos
            states, pos = next_states, pos + 1
            for state in states:
                if template := self._accepted.get(state):
                    match_ends[template] = pos
                    for wildcard in self._unbounded[template]:
                        if wildcard < state:
                            open_wildcards.pop(wildcard, None)
            if open_wildcards:
                open_wildcards = {
                    s: start
                    for s, start in open_wildcards.items()
                    if self._free[s].holds(words, start, pos)
                }
                states.update(open_wildcards)
        failed_from |= {
            s: start for s, start in open_wildcards.items() if self._free[s].unbounded
        }
        return match_ends

    def _add_markup(self, markup: str) -> set[int]:
        states, optional_stack = {_START_STATE}, []
        for is_tag, part in zip(
            itertools.cycle([False, True]), _TAG_PATTERN.split(markup)
        ):
            if not is_tag:
                states = self._add_words(states, plain_words(part.encode()))
            elif part.startswith("beginOptional"):
                optional_stack.append(states)
            elif part == "endOptional" and optional_stack:
                states = states | optional_stack.pop()
            elif part.startswith("var;"):
                states = self._add_replaceable(states, part)
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        if optional_stack:
            raise ValueError("An optional region of a template is not closed")
        return states

    def _add_replaceable(self, states: set[int], tag: str) -> set[int]:
        if choices := _LITERAL_CHOICES_PATTERN.search(tag):
            phrases = map(plain_words, choices[1].encode().split(b"|"))
            return set().union(*(self._add_words(states, words) for words in phrases))
        # A leading wildcard is not included in the match.
        if states == {_START_STATE}:
            return states
        (wildcard,) = self._add_words(states - {_START_STATE}, [_ANY_WORD])
        max_characters = (
            int(bound[1]) if (bound := _MAX_LENGTH_PATTERN.search(tag)) else math.inf
        )
        self._free[wildcard] = _WildcardBounds(self._max_replaced_words, max_characters)
        return states | {wildcard}

    def _add_words(self, states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            self._fewest_words.append(
                min(self._fewest_words[state] for state in states) + 1
            )
            states = {len(self._moves)}
            self._moves.append({})
        return states
