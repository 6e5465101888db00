import itertools
import random
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    documents,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tieout.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tieout.session import ROWS_PER_TASK


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = WHITESPACE_TOKEN_PATTERN.findall(lowercase_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return to_signed_int64(sum(bit << position for position, bit in enumerate(bits)))


def find_near_pairs(fingerprints, max_bits):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def compute_expected_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(seed):
    """Generate random walks with steps around each Hamming threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(seed), {0, 2**64 - 1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            bit_range = rng.choice([range(64), range(8), range(4, 12), range(56, 64)])
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(bit_range, rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    fingerprints |= {
        centre ^ (rng.getrandbits(64) & 0x8102040810204183) for _ in range(150)
    }
    return [to_signed_int64(fingerprint) for fingerprint in fingerprints]


@pytest.mark.parametrize(
    "max_bits, rows_per_task",
    [(0, 9999), (1, 9999), (2, 9999), (3, 9999), (4, 9999), (3, 40)],
)
def test_edge_components_match_brute_force(spark, settings, max_bits, rows_per_task):
    settings({ROWS_PER_TASK: str(rows_per_task)})
    values = generate_clustered_fingerprints(max_bits)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, max_bits).collect()
    assert compute_expected_components(values, edges) == compute_expected_components(
        values, find_near_pairs(values, max_bits)
    )


def build_edge_case_rows():
    base = generate_text(1500, 1).split()
    edited = [
        " ".join([*base[:n], "changed", *base[n + 1 :]]) for n in range(100, 1500, 100)
    ]
    texts = [
        *edited,
        None,
        "",
        " \t\n",
        "ONE two",
        "one\vTWO",
        "Été",
        "été",
        "a\u00a0b c",
    ]
    texts += [
        generate_text(70_000, 2),
        *(generate_text(80, seed) for seed in range(3, 10)),
    ]
    rows = list(enumerate(texts, start=10))
    return [
        *rows,
        rows[0],
        rows[0],
        (10, "same id"),
        (None, edited[3]),
        *[(None, "no id")] * 2,
    ]


def compute_expected_clusters(rows):
    hashes = [reference_simhash(text) for _, text in rows]
    components = compute_expected_components(
        set(hashes), find_near_pairs(set(hashes), 3)
    )
    for (doc_id, _), fingerprint in zip(rows, hashes):
        ids = [
            other_id
            for (other_id, _), h in zip(rows, hashes)
            if h in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(ids) - {None}, default=None), len(ids)


def test_edge_case_clusters_match_brute_force(spark):
    rows = build_edge_case_rows()
    expected = Counter(compute_expected_clusters(rows))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, root, size in expected
                if root == 10 and size > 1
            }
        )
        > 1
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_rows(cluster_near_duplicates(docs_df)) == expected


@pytest.mark.parametrize("rows_per_task", [9999, 8])
def test_deduplication_keeps_one_row_per_cluster(spark, settings, rows_per_task):
    settings({ROWS_PER_TASK: str(rows_per_task)})
    text = generate_text(3000, 1)
    assert find_near_pairs(
        [reference_simhash(text), reference_simhash(text + " more")], 3
    )
    rows = [
        *[(3, text)] * 3,
        (None, text),
        (9, text + " more"),
        (3, "same id, other text"),
    ]
    rows += [
        *[(None, "no id")] * 2,
        (5, None),
        (4, ""),
        *((n, text) for n in range(20, 40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text), (3, "same id, other text"), (None, "no id"), (4, "")]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
