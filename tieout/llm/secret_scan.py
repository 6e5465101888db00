"""Credential detection and redaction using a single automaton for all rules.

One pass over the bytes finds the start offsets of all matches, at a cost independent of the number
of rules. Only the matches themselves are rescanned, to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tieout.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from tieout.llm.texts import apply_text_udf


class SecretRule(NamedTuple):
    """A secret detection rule. A match of `pattern` is dropped unless it also matches `required`."""

    kind: str
    pattern: str
    required: str = r"[\s\S]+"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        required=r"""[^:=]+[:=] *["']?[A-Za-z0-9+/_.=-]{6,}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", required=r".{20,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Private key lines may be indented, as in YAML, or separated by escaped newlines, as in JSON.
_LINE_BREAK_PATTERN = r"(\r?\n|(\\r)?\\n)[ \t]*"
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----"
    rf"({_LINE_BREAK_PATTERN}(Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*)*"
    rf"(({_LINE_BREAK_PATTERN})?({_LINE_BREAK_PATTERN}[A-Za-z0-9+/=]+)+)?"
)

# Published formats of common credentials.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY_PATTERN),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", required=r".{40,}"),
    SecretRule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", required=r".{20,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", required=r".{32,}"),
    SecretRule("google", r"AIza[\w-]+", required=r".{39}"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", required=r".{40,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` array with each match's `kind`, `start` and exclusive `end` in code points.

    Per rule, matches are leftmost-longest and non-overlapping; a dropped match still consumes its
    text. Spans are sorted by start, then by the order of `rules`. Each row is scanned independently
    and in full, including duplicates, and a null or empty text has no spans. An existing `secrets`
    column is replaced, other columns pass through, and empty input returns no rows.
    """
    scanner = _SecretScanner(rules)

    def find_spans(texts: list[bytes]) -> list:
        return [
            _to_code_point_offsets(text, spans)
            for text, spans in zip(texts, scanner.scan(texts))
        ]

    spans = apply_text_udf(
        find_spans, "array<struct<kind string, start long, end long>>", "text"
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in `text` with `marker`, merging overlaps.

    A null text stays null.
    """
    scanner = _SecretScanner(rules)

    def redact(texts: list[bytes]) -> list[bytes]:
        return [
            marker.encode().join(_iter_unmatched_segments(*pair))
            for pair in zip(texts, scanner.scan(texts))
        ]

    redacted = apply_text_udf(redact, "binary", "text").cast("string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._kinds = [rule.kind for rule in rules]
        self._finder = compile_start_finder([rule.pattern for rule in rules])
        self._matchers = [
            compile_matcher([rule.pattern, rule.required]) for rule in rules
        ]
        if self._finder.accepts[self._finder.start].any():
            raise ValueError("A rule must not match the empty text")

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text's secrets, using byte offsets."""
        data = SEPARATOR.join(texts)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        spans = [[] for _ in texts]
        for start, rule_idx, end in sorted(self._matches(data)):
            text_idx = offsets.searchsorted(start, "right") - 1
            spans[text_idx].append(
                (
                    self._kinds[rule_idx],
                    start - offsets[text_idx],
                    end - offsets[text_idx],
                )
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self._finder.states_after(data[::-1])[::-1]
        candidates = np.flatnonzero(self._finder.accepts.any(axis=1)[states])
        for rule_idx, matcher in enumerate(self._matchers):
            starts = candidates[self._finder.accepts[states[candidates], rule_idx]]
            end = 0
            while (next_idx := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_idx])
                end, accepted = matcher.longest_match(data, start)
                if accepted.all():
                    yield start, rule_idx, end


def _to_code_point_offsets(
    text: bytes, spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    if not spans:
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return [
        (kind, *(pos - continuation_offsets.searchsorted(pos) for pos in bounds))
        for kind, *bounds in spans
    ]


def _iter_unmatched_segments(
    text: bytes, spans: list[tuple[str, int, int]]
) -> Iterator[bytes]:
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]
