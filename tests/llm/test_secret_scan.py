import random
import re

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tieout.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)

# All credentials in this file are fake test data.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = (
    *(
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "apikey",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ),
    *(
        "token=",
        "AKIA",
        "EXAMPLE0",
        "abcdef012345",
        "x",
        "é",
        "😀",
        "to\u212aen",
        ACCESS,
        HEX,
    ),
)
REFERENCE_REGEX_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_secrets_brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_REGEX_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_edge_cases_and_random_texts_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        HEX[:23],
        HEX[:12],
        HEX[:12],
        "f" * 100_000,
    ]
    texts += [f"{generate_text(300_000, 1)} é {ACCESS}"]
    rows = [*enumerate(texts), *[(None, f"secret: {HEX}")] * 2]
    docs = with_conflicting_columns(documents(spark, rows), "secrets")
    result_df = find_secrets(docs, GENERIC_RULES)
    assert result_df.columns == docs.columns
    assert [list(map(tuple, row.secrets)) for row in result_df.collect()] == [
        find_secrets_brute_force(text) for _, text in rows
    ]


def test_detects_known_formats_without_false_positives(spark):
    cases = {
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n": ["private_key"],
        "ghp_" + "X" * 36: ["github"],
        "xoxb-0000-0000-XXXXXXXXXXXX": ["slack"],
        "sk_live_" + "X" * 24: ["stripe"],
        "AIza" + "X" * 35: ["google"],
        "eyJXXXXXXXXXXXX.eyJXXXXXXXXXXXX.XXXXXXXXXXXX": ["jwt"],
        "postgres://user:made-up@db.invalid/x": ["url_password"],
        "ghp_short https://host.invalid:8080/a@b the token of thanks": [],
    }
    result_rows = find_secrets(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [span.kind for span in row.secrets] for row in result_rows
    } == cases


def test_redaction_merges_overlapping_spans(spark):
    texts = [f'é token = "{HEX}" and {ACCESS}', HEX, "clean", "", None]
    redacted = redact_secrets(documents(spark, enumerate(texts)), marker="#").collect()
    assert [row.text for row in redacted] == ['é #" and #', "#", "clean", "", None]


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_rejects_rule_that_matches_empty_string(spark):
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), [SecretRule("anything", "a*")])


def test_redacts_entire_private_key_across_formats(spark):
    body = ["TWFkZSB1cCBmb3IgYSB0ZXN0+/" * 2, "bm90IGEga2V5=="]
    keys = (
        ["-----BEGIN PRIVATE KEY-----", *body],
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: X-1,0",
            "",
            *body,
        ],
        [
            "-----BEGIN PGP PRIVATE KEY BLOCK-----",
            "Version: Made up 1.0",
            "",
            *body,
            "=AbCd",
        ],
    )
    # Line separators as they appear in plain files, indented YAML blocks and JSON strings.
    separators = ("\n", "\r\n", "\n    ", r"\n", r"\r\n")
    texts = [
        f"key: {sep.join(lines)}\n\nNext paragraph"
        for lines in keys
        for sep in separators
    ]
    redacted = redact_secrets(documents(spark, enumerate(texts))).collect()
    assert [row.text for row in redacted] == ["key: [SECRET]\n\nNext paragraph"] * len(
        texts
    )
