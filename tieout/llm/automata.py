"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, character classes, `.`, groups, `|`, greedy quantifiers and a
leading `(?i)`. Anchors, lookarounds and backreferences are rejected, as this DFA cannot match them.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Delimiter for concatenated texts. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"

_ALPHABET = bytes(range(255))
_TOKEN_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]])*\]|\\x..|\\.|\(\?:|\{\d+,?\d*\}|.", re.DOTALL
)
_UNSUPPORTED_TOKEN_PATTERN = re.compile(
    r"[$^?*+]|\\[AbBZz1-9]|.*[^\x00-\x7f].*", re.DOTALL
)
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. `columns` maps each byte to its column in `transitions`, which has one
    row per state. `accepts[state, pattern]` is true if the state accepts that pattern.
    """

    columns: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into chunks that run speculatively from the start state in one
        vectorized pass. A chunk whose actual initial state differs is then rescanned until the
        two runs converge, usually within a few bytes.
        """
        chunk_size = math.isqrt(len(data) // 4) | 1
        symbols = (data + SEPARATOR * (-len(data) % chunk_size)).translate(self.columns)
        symbols_by_step = np.frombuffer(symbols, np.uint8).reshape(-1, chunk_size).T
        chunk_states = np.empty(symbols_by_step.shape, self.transitions.dtype)
        current_states = np.full(symbols_by_step.shape[1], self.start)
        for step, step_symbols in enumerate(symbols_by_step):
            current_states = chunk_states[step] = self.transitions[
                current_states, step_symbols
            ]

        states = chunk_states.T.ravel()
        for chunk_start in range(chunk_size, len(symbols), chunk_size):
            for offset in range(chunk_start, chunk_start + chunk_size):
                state = self.transitions[states[offset - 1], symbols[offset]]
                if state == states[offset]:
                    break
                states[offset] = state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> tuple[int, np.ndarray]:
        """Return the end of pattern 0's longest match from `start`, and the accept flags there."""
        state = self.start
        end = start
        match_state = self.start
        for offset in range(start, len(data)):
            state = self.transitions[state, self.columns[data[offset]]]
            if self.accepts[state, 0]:
                end, match_state = offset + 1, state
            elif state == self.transitions[state, self.columns[ord(SEPARATOR)]]:
                break
        return end, self.accepts[match_state]


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts when the input consumed so far fully matches a pattern."""
    trees = [_parse(pattern) for pattern in patterns]
    return _minimize(_determinize(_NFA(trees, backwards=False), restart=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans reversed input and accepts at every byte where a match starts."""
    trees = [_strip_optional_suffix(_parse(pattern)) for pattern in patterns]
    return _minimize(_determinize(_NFA(trees, backwards=True), restart=True))


class _NFA:
    """A Thompson NFA. Node i accepts pattern i. Every other node transitions to its `targets` on
    any byte in its `reads` entry, or by an epsilon transition if that entry is None."""

    def __init__(self, trees: Sequence[tuple], backwards: bool):
        self._backwards = backwards
        self.reads: list[frozenset[int] | None] = [frozenset() for _ in trees]
        self.targets: list[list[int]] = [[] for _ in trees]
        self.entries = [
            self._add(tree, accept_node) for accept_node, tree in enumerate(trees)
        ]

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting nodes in the epsilon closure of `nodes`."""
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.targets[node] if self.reads[node] is None else ()
        return frozenset(node for node in visited if self.reads[node] is not None)

    def _add(self, tree, next_node: int) -> int:
        match tree:
            case ("choice", branches):
                return self._node([self._add(branch, next_node) for branch in branches])
            case ("sequence", subtrees):
                for subtree in subtrees if self._backwards else reversed(subtrees):
                    next_node = self._add(subtree, next_node)
                return next_node
            case ("repeat", subtree, min_count, None):
                loop = self._node([next_node])
                self.targets[loop].append(self._add(subtree, loop))
                return self._add(("sequence", [subtree] * min_count), loop)
            case ("repeat", subtree, min_count, max_count):
                entry = next_node
                for _ in range(max_count - min_count):
                    entry = self._node([self._add(subtree, entry), next_node])
                return self._add(("sequence", [subtree] * min_count), entry)
        return self._node([next_node], reads=tree)

    def _node(self, targets: list[int], reads: frozenset[int] | None = None) -> int:
        self.reads.append(reads)
        self.targets.append(targets)
        return len(self.reads) - 1


def _parse(pattern: str) -> tuple:
    """Parse a pattern into an AST, using `re` to validate syntax and expand character classes."""
    flags = re.compile(pattern.encode()).flags
    tokens = deque([*_TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")), ")"])

    def parse_group() -> tuple:
        branches = [[]]
        while (token := tokens.popleft()) != ")":
            if _UNSUPPORTED_TOKEN_PATTERN.fullmatch(token):
                raise ValueError(f"An automaton cannot follow {token!r} in {pattern!r}")
            if token == "|":
                branches.append([])
            elif token in ("(", "(?:"):
                branches[-1].append(parse_quantifier(parse_group()))
            else:
                matching_bytes = b"".join(re.findall(token.encode(), _ALPHABET, flags))
                branches[-1].append(parse_quantifier(frozenset(matching_bytes)))
        return "choice", [("sequence", subtrees) for subtrees in branches]

    def parse_quantifier(subtree):
        if tokens[0] in _QUANTIFIER_BOUNDS:
            return "repeat", subtree, *_QUANTIFIER_BOUNDS[tokens.popleft()]
        if tokens[0].startswith("{") and tokens[0].endswith("}"):
            bounds = tokens.popleft()[1:-1].split(",")
            return (
                "repeat",
                subtree,
                int(bounds[0]),
                int(bounds[-1]) if bounds[-1] else None,
            )
        return subtree

    return parse_group()


def _strip_optional_suffix(tree: tuple) -> tuple:
    """Drop trailing optional terms to reduce the state count without changing match starts."""
    match tree:
        case ("choice", branches):
            return "choice", [_strip_optional_suffix(branch) for branch in branches]
        case ("sequence", [*subtrees, ("repeat", _, 0, _)]):
            return _strip_optional_suffix(("sequence", subtrees))
    return tree


def _determinize(nfa: _NFA, restart: bool, max_states: int = 50_000) -> Automaton:
    """Convert an NFA to a DFA by subset construction. With `restart`, matches are unanchored."""
    char_classes = list(dict.fromkeys(filter(None, nfa.reads)))
    membership = [
        [byte in members for members in (_ALPHABET, *char_classes)]
        for byte in range(256)
    ]
    _, representatives, columns = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    start = nfa.closure(nfa.entries)
    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        transitions.append([])
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                nfa.targets[n][0] for n in subset if byte in nfa.reads[n]
            )
            next_subset = next_subset | start if restart else next_subset
            if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
        if len(subsets) > max_states:
            raise ValueError(
                f"The patterns need over {max_states} states; shorten their repeats"
            )
    accepts = [
        [node in subset for node in range(len(nfa.entries))] for subset in subsets
    ]
    return Automaton(
        bytes(columns.tolist()), np.array(transitions), np.array(accepts, bool), 0
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA by merging equivalent states using Moore's partition refinement."""
    blocks = np.zeros(len(dfa.transitions), np.intp)
    while True:
        signatures = np.column_stack([blocks, dfa.accepts, blocks[dfa.transitions]])
        _, representatives, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if refined.max() == blocks.max():
            transitions = refined[dfa.transitions[representatives]].astype(np.uint16)
            start = int(refined[dfa.start])
            return Automaton(
                dfa.columns, transitions, dfa.accepts[representatives], start
            )
        blocks = refined
