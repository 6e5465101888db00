import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset, collect_rows
from tieout.llm import decontamination
from tieout.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_TEXT = "One two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def tokenize(text):
    return tuple(WORD_PATTERN.findall(lowercase_ascii(text)))


def sliding_windows(words, size):
    return (
        [words[i : i + size] for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )


def find_contamination_brute_force(docs, items):
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            for window in sliding_windows(tokenize(item_text), 10):
                for i in range(len(words)):
                    if words[i : i + len(window)] == window:
                        matched_positions.update(range(i, i + len(window)))
                        matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def generate_random_text(rng, n_words, vocabulary="ab"):
    return " ".join(rng.choices(vocabulary, k=n_words))


def test_edge_cases_match_brute_force(spark):
    items = [
        (1, BENCHMARK_TEXT),
        (2, "Short, item"),
        (2, "SOLO"),
        (10, BENCHMARK_TEXT),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless but seven words long it is"), (5, "Été à Paris")]
    docs = [
        (1, f"before {BENCHMARK_TEXT.upper().replace(' ', ',\n')} after"),
        (2, "two three four five six seven eight nine ten"),
        (3, None),
        (4, ""),
        (None, "a short-item and a solo"),
        (None, "clean"),
        *[(5, BENCHMARK_TEXT)] * 2,
        (5, "same id, other text"),
        (6, f"{generate_text(250_000, 1)} {BENCHMARK_TEXT}"),
        (7, "nameless but seven words long it is"),
        (8, "été à paris"),
        (9, "Été à PARIS"),
        (11, "one two three four five"),
        (12, "six seven eight nine ten"),
    ]
    result = find_contamination(
        with_conflicting_columns(documents(spark, docs).coalesce(1)),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert collect_rows(result.per_document()) == to_multiset(
        find_contamination_brute_force(docs, items)
    )


def test_saturated_filter_and_shuffle_join_match_brute_force(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BLOCKS", 1)
    rng = random.Random(1)
    items = [(n, generate_random_text(rng, rng.randint(4, 14))) for n in range(15)]
    docs = [
        (n, generate_random_text(rng, rng.randint(0, 60), "aabbc")) for n in range(80)
    ]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert collect_rows(result.per_document()) == to_multiset(
        find_contamination_brute_force(docs, items)
    )


def test_partial_containment_matches_brute_force(spark):
    rng = random.Random(2)
    items = [
        (n, generate_random_text(rng, rng.randint(2, 14), "abcd")) for n in range(12)
    ]
    docs = [
        (n, generate_random_text(rng, rng.randint(0, 40), "abcd")) for n in range(60)
    ]
    expected = set()
    for window in {
        window
        for _, item_text in items
        for window in sliding_windows(tokenize(item_text), 12)
    }:
        shingles = set(sliding_windows(window, 3))
        for doc_id, text in docs:
            for start, span in enumerate(sliding_windows(tokenize(text), len(window))):
                n_shared = len(shingles & set(sliding_windows(span, 3)))
                if n_shared >= math.ceil(len(shingles) / 2):
                    expected.add(
                        (doc_id, start, " ".join(window), n_shared / len(shingles))
                    )

    result = find_contamination(
        documents(spark, docs), benchmark(spark, items), 12, 3, 0.5
    )
    assert any(containment < 1 for *_, containment in expected)
    assert collect_rows(
        result.spans(), "doc_id", "first_word", "wording", "containment"
    ) == to_multiset(expected)


def test_items_with_shared_prefix_match_brute_force(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [
        (
            n,
            (
                f"{BENCHMARK_TEXT} {generate_text(4, n)}"
                if n % 4
                else generate_text(12, n)
            ),
        )
        for n in range(120)
    ]
    docs = [(n, f"{generate_text(5, 200 + n)} {BENCHMARK_TEXT}") for n in range(20)]
    docs += [
        (20, items[1][1]),
        (21, f"{items[4][1]} {BENCHMARK_TEXT}"),
        (22, items[8][1]),
        (23, "clean"),
    ]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert collect_rows(result.per_document()) == to_multiset(
        find_contamination_brute_force(docs, items)
    )
    prefixed_item_ids = [n for n in range(120) if n % 4]
    spans = collect_rows(result.spans().filter("doc_id = 0"), "first_word", "item_ids")
    assert spans == to_multiset(
        (first_word, prefixed_item_ids) for first_word in (5, 6, 7)
    )


def test_drop_contaminated_evaluates_rows_independently(spark):
    rows = [
        (1, BENCHMARK_TEXT),
        (1, "clean"),
        (None, BENCHMARK_TEXT),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_TEXT)]))
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == Counter(
        row for row in rows if row[1] != BENCHMARK_TEXT
    )


def test_handles_empty_inputs(spark):
    rows, no_rows = [(1, BENCHMARK_TEXT)], []
    empty_docs_result = find_contamination(
        documents(spark, no_rows), benchmark(spark, rows)
    )
    assert empty_docs_result.per_document().isEmpty()
    empty_benchmark_result = find_contamination(
        documents(spark, rows), benchmark(spark, no_rows)
    )
    assert collect_rows(empty_benchmark_result.per_document()) == to_multiset(
        [(1, 12, 0, [])]
    )


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError):
        find_contamination(documents(spark, []), benchmark(spark, []), window_words=3)
