import random
import re

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tieout.llm.license_templates import Template
from tieout.llm.licenses import find_licenses

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """Copyright (c) 2020 Example Works.
Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
 *  Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
{third}THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND ITS CONTRIBUTORS "AS IS" AND ANY EXPRESS"""
BSD_THIRD_CLAUSE = """3. Neither the name of Example Works nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""


def test_labels_license_notices(spark):
    cases = {
        BSD_LICENSE_TEXT.format(third=""): ["bsd-2-clause"],
        BSD_LICENSE_TEXT.format(third=BSD_THIRD_CLAUSE): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.format(third="").replace(
            "are permitted", "are not permitted"
        ): [],
        BSD_LICENSE_TEXT.format(
            third=BSD_THIRD_CLAUSE.replace("Example Works", generate_text(31, 1))
        ): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.format(third="").replace(
            "EXAMPLE WORKS", generate_text(20_000, 1)
        ): ["bsd-2-clause"],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "Apache License\n   Version 2.0, January 2004": ["apache", "apache-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["lgpl-3.0"],
        "RELEASED UNDER\nMIT-LICENCE": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "We submit licenses for the apache licensees, cc bye": [],
        f"{generate_text(250_000, 1)} All rights reserved.": ["all-rights-reserved"],
        "": [],
        None: [],
    }
    result_rows = find_licenses(documents(spark, enumerate(cases))).collect()
    labels = [
        sorted({match.label for match in row.licenses.matches}) for row in result_rows
    ]
    assert labels == list(cases.values())


def test_template_markup_matches_equivalent_regex(spark):
    wildcard = '<<var;name="x";original="b";match=".+">>'
    choice = '<<var;name="y";match="b c|d">>'
    regex_by_markup = {
        f"a {wildcard} b c": "a.{0,2}bc",
        f"<<beginOptional>>c <<beginOptional>>d<<endOptional>><<endOptional>> a {choice}": (
            "(cd?)?a(bc|d)"
        ),
        f"{wildcard} d <<beginOptional>>a b<<endOptional>> {wildcard}": "d(ab)?",
        "a a": "aa",
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(200)]

    def find_matches_brute_force(text):
        for template_no, pattern in enumerate(regex_by_markup.values()):
            start = 0
            while start < len(text):
                candidate_ends = range(start, len(text) + 1)
                ends = [
                    end
                    for end in candidate_ends
                    if re.fullmatch(pattern, text[start:end])
                ]
                if ends:
                    yield start, max(ends), template_no
                start = max(ends, default=start + 1)

    templates = [Template("t", markup) for markup in regex_by_markup]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for text, row in zip(
        texts, find_licenses(docs, templates, max_replaced_words=2).collect()
    ):
        actual = [
            (m.first_word, m.end_word, m.template_no) for m in row.licenses.matches
        ]
        assert (row.licenses.n_words, actual) == (
            len(text),
            sorted(find_matches_brute_force(text)),
        )


def test_wildcard_length_is_bounded_only_by_its_pattern(spark):
    unbounded = '<<var;name="x";match=".+">>'
    bounded = '<<var;name="y";match=".{0,5}">>'
    regex_by_markup = {
        f"a {unbounded} b c d": "a.*?bcd",
        f"a b {unbounded} c c {unbounded} d a <<beginOptional>>b<<endOptional>>": "ab.*?cc.*?dab?",
        f"a {bounded} b c": "a.{0,3}bc",
        f"d d {unbounded}": "dd",
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 200))) for _ in range(200)]
    templates = [Template("t", markup) for markup in regex_by_markup]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for text, row in zip(texts, find_licenses(docs, templates).collect()):
        assert [
            (m.first_word, m.end_word, m.template_no) for m in row.licenses.matches
        ] == sorted(
            (*match.span(), template_no)
            for template_no, pattern in enumerate(regex_by_markup.values())
            for match in re.finditer(pattern, text)
        )


def test_matches_consecutive_licenses_separately_and_ignores_truncated_ones(spark):
    complete = BSD_LICENSE_TEXT.format(third=BSD_THIRD_CLAUSE) + "\n"
    truncated = complete.partition('"AS IS"')[0]
    row = find_licenses(
        documents(spark, [(1, complete * 3 + truncated * 2000)])
    ).first()
    assert [match.label for match in row.licenses.matches] == ["bsd-3-clause"] * 3


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "MIT License")] * 2), "licenses"
    )
    result_df = find_licenses(docs)
    assert result_df.columns == docs.columns
    assert [row.licenses.matches[0].label for row in result_df.collect()] == [
        "mit",
        "mit",
    ]
    assert find_licenses(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "",
    ],
)
def test_rejects_invalid_templates(spark, markup):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), [Template("t", markup)])
