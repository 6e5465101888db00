import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm.automata import compile_matcher, compile_start_finder

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "c", "[ab]", "[^a]", ".", r"\w"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from([*"?*+", "{2}", "{1,2}", "{2,}"])
        ),
    ),
    max_leaves=4,
)


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc\n", max_size=10))
def test_automata_match_backtracking_regex(patterns, text):
    data = text.encode()
    finder = compile_start_finder(patterns)
    is_match_start = finder.accepts[finder.states_after(data[::-1])[::-1]]
    for pattern_idx, pattern in enumerate(patterns):
        matcher = compile_matcher([pattern])
        for start in range(len(text)):
            ends = [
                n
                for n in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:n])
            ]
            assert is_match_start[start, pattern_idx] == bool(ends)
            assert matcher.longest_match(data, start)[0] == max(ends, default=start)


def test_equivalent_patterns_minimize_to_same_state_count():
    simple, redundant = (
        compile_matcher([p]) for p in ("[ab]*abb", "(a*|b*|ab)*(abb|aabb)")
    )
    # Four states track progress through the suffix, plus one dead state.
    assert len(simple.transitions) == len(redundant.transitions) == 5


def test_state_propagates_across_lanes():
    finder = compile_start_finder(["xa*y"])
    data = b"x" + b"a" * 5000 + b"y"
    is_match_start = finder.accepts[finder.states_after(data[::-1])[::-1], 0]
    assert is_match_start.nonzero()[0].tolist() == [0]


@pytest.mark.parametrize("pattern", ["^a", r"a\b", r"(a)\1", "a(?=b)", "a+?", "[é]"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher([pattern])
