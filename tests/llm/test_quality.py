import base64
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tieout.llm.quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    fit_compression_floors,
    evaluate_quality,
)

METRIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    text = text or ""
    words = WHITESPACE_TOKEN_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        sum(
            bool(WHITESPACE_TOKEN_PATTERN.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_random_text(n_bytes):
    """Generate synthetic text from Base64-encoded random bytes."""
    return base64.encodebytes(random.Random(1).randbytes(n_bytes)).decode()


def generate_repetitive_text(n_lines):
    """Generate repetitive text with no repeated word trigrams."""
    return "\n".join(f"{'=' * 70} row-{n}" for n in range(n_lines))


def padded(n_words):
    """Generate synthetic prose with symbols appended to each word."""
    return " ".join(f"{word}***" for word in generate_text(n_words, 0).split())


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return synthetic texts with log-spaced lengths from 100 to 800 words."""
    return [generate_text(round(100 * 2 ** (n / 200)), n) for n in range(600)]


def get_retained_texts(spark, texts, rules=None) -> set:
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "measured", "ratio", "length"
    )
    return {
        row.text
        for row in drop_low_quality(
            docs, rules or fit_compression_floors(docs)
        ).collect()
    }


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(1), [*"aé😀", "#<", *"  \n\r\v\u00a0\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    distinct_words = [f"w{n}" for n in range(50)]
    texts += [
        None,
        "",
        generate_text(250_000, 1),
        " ".join(distinct_words),
        " ".join(distinct_words[:49]),
    ]
    texts += [" ".join(["x"] * n + distinct_words) for n in (50, 51)]
    rows = [*enumerate(texts), *[(None, "twice")] * 2]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "quality")
    )
    assert collect_rows(
        evaluated_df.select("doc_id", "quality.*"), "doc_id", *METRIC_FIELDS
    ) == Counter((doc_id, *compute_expected_metrics(text)) for doc_id, text in rows)


def test_compression_bands_reject_texts_that_pass_word_rules(spark):
    mixed_text = f"{generate_repetitive_text(200)}\n{generate_random_text(12_000)}"
    cases = {
        **{generate_text(n, n): "inside" for n in (50, 120, 400, 3000, 40_000)},
        generate_text(800, 1, "оеаинтсрвлкмдп"): "inside",
        generate_repetitive_text(40): "repetitive",
        generate_repetitive_text(2000): "repetitive",
        generate_random_text(6000): "incompressible",
        f"{generate_text(1000, 1)} {generate_random_text(4000)}": "incompressible",
        mixed_text: "incompressible",
    }
    rows = evaluate_quality(documents(spark, enumerate(cases))).collect()
    quality_by_text = {row.text: row.quality for row in rows}
    assert [(q.base_failed, q.band, q.kept) for q in quality_by_text.values()] == [
        (False, band, band == "inside") for band in cases.values()
    ]
    bounds = QualityRules().band_for(len(mixed_text))
    assert bounds.lowest < quality_by_text[mixed_text].ratio < bounds.highest


def test_compression_band_bounds_are_inclusive(spark):
    docs = documents(spark, [(1, generate_text(100, 1))])
    ratio = evaluate_quality(docs).first().quality.ratio
    assert (
        drop_low_quality(
            docs, QualityRules(bands=(CompressionBand(0, ratio, ratio),))
        ).count()
        == 1
    )


def test_drop_low_quality_leaves_retained_rows_unchanged(spark):
    clean_text = generate_text(200, 1)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, generate_repetitive_text(100)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "quality", "kept")
    assert drop_low_quality(docs).collect() == docs.collect()[:3]
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_fitted_floors_reject_padding_and_retain_non_latin_text(spark, corpus):
    clean_texts = [
        *corpus,
        generate_text(60_000, 1),
        generate_text(150, 1, "оеаинтсрвлкмдп"),
    ]
    padded_texts = [padded(200), padded(4000)]
    assert get_retained_texts(spark, padded_texts, QualityRules()) == set(padded_texts)
    assert get_retained_texts(spark, [*clean_texts, *padded_texts, None, ""]) == set(
        clean_texts
    )


def test_near_duplicates_do_not_increase_floors(spark, corpus):
    high_entropy_text = f"{generate_text(200, 1)} {generate_random_text(300)}"
    texts = [*corpus, *(f"{high_entropy_text} {n}" for n in range(2000))]
    assert get_retained_texts(spark, texts) == set(texts)


@pytest.mark.parametrize("n_copies, space", [(200, " "), (10_000, " "), (200, "_")])
def test_low_quality_near_duplicates_do_not_affect_other_rows(
    spark, corpus, n_copies, space
):
    texts = [*corpus, padded(200), padded(260), padded(4000)]
    # Synthetic low-quality texts, each about one chunk long with one word replaced.
    words = padded(260).split()
    near_duplicates = [
        space.join([*words[: n % 260], f"edit{n}", *words[n % 260 + 1 :]])
        for n in range(n_copies)
    ]
    assert (
        get_retained_texts(spark, texts + near_duplicates)
        == get_retained_texts(spark, texts)
        == set(corpus)
    )


@pytest.mark.parametrize("step", [1, 5, 30])
def test_rejects_padding_regardless_of_corpus_size(spark, corpus, step):
    clean_texts = [*corpus[::step], generate_text(60, 1), generate_text(60_000, 1)]
    assert get_retained_texts(spark, [*clean_texts, padded(200), padded(4000)]) == set(
        clean_texts
    )


def test_sparse_length_range_uses_floor_from_neighboring_lengths(spark, corpus):
    clean_texts = [text for text in corpus if not 1400 < len(text) < 2100]
    assert get_retained_texts(spark, [*clean_texts, padded(200)]) == set(clean_texts)


def test_floors_depend_only_on_distinct_texts(spark, corpus):
    corpus_df = documents(spark, enumerate(corpus))
    edge_case_df = documents(spark, [(None, corpus[300])] * 500 + [(1, None), (1, "")])
    floors = fit_compression_floors(corpus_df).floors
    assert (
        floors
        and fit_compression_floors(corpus_df.union(edge_case_df).repartition(7)).floors
        == floors
    )
    assert (
        fit_compression_floors(edge_case_df)
        == fit_compression_floors(documents(spark, []))
        == QualityRules()
    )


def test_bands_must_cover_every_length():
    with pytest.raises(ValueError):
        QualityRules(bands=(CompressionBand(100, 0.2, 0.8),))
