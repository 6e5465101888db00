import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support.compare import collect_rows
from tieout.llm.mixing import compute_golden_ratio_stride, mix_sources


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def compute_expected_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap sources at `max_epochs` and redistribute the excess."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        shares = {source: per_weight * weights[source] for source in uncapped}
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["Z", "a", "hot", "hot", "hot", "hot", "é", "\uff5e", "😀", None]
    generated = [
        (n, "w\t" * rng.randint(1, 60), rng.choice(sources)) for n in range(600)
    ]
    edge_cases = [
        (600, None, "a"),
        (601, "", "empty"),
        (602, "w " * 5000, "hot"),
        (603, "w w w", "tiny"),
    ]
    return [
        *generated,
        *edge_cases,
        generated[0],
        (0, "same id", "a"),
        (None, "no id", None),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "taken", "target", "epoch"
    )
    return mix_sources(docs, (5, 2, 1), volume=1.5, block_words=16)


def test_each_source_meets_target_word_count(mix, rows):
    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += len((text or "").split())
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert 0 < sum(targets[name] < 2 * sizes[name] for name in sizes) < len(sizes)

    sampled_word_counts = Counter()
    result_rows = mix.per_document().collect()
    assert len(result_rows) == len(set(rows))
    for row in result_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_word_counts[row.source] += row.taken
    assert all(abs(sampled_word_counts[name] - targets[name]) <= 0.5 for name in sizes)


def test_blocks_have_fixed_size_and_interleave_sources_proportionally(mix, rows):
    source_by_doc = {doc_id: source for doc_id, _, source in rows if doc_id != 0}
    slots, source_by_slot = defaultdict(list), {}
    for segment in mix.blocks().collect():
        slots[segment.slot] += range(
            segment.position, segment.position + segment.n_words
        )
        if segment.doc_id in source_by_doc:
            assert (
                source_by_slot.setdefault(segment.slot, source_by_doc[segment.doc_id])
                == source_by_doc[segment.doc_id]
            )
    assert sorted(slots) == list(range(len(slots)))
    assert all(
        sorted(positions) == list(range(len(positions))) for positions in slots.values()
    )
    assert sum(len(positions) != 16 for positions in slots.values()) <= len(
        set(source_by_slot.values())
    )

    for source, n_blocks in Counter(source_by_slot.values()).items():
        source_slots = sorted(
            slot for slot in source_by_slot if source_by_slot[slot] == source
        )
        assert (
            max(
                abs(rank - slot * n_blocks / len(slots))
                for rank, slot in enumerate(source_slots)
            )
            < 6
        )


def test_returns_full_document_once_per_sampled_epoch(mix):
    expected_counts = Counter()
    for row in mix.per_document().filter("taken > 0").collect():
        expected_counts[row.doc_id, row["size"]] += -(-row.taken // row["size"])
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    assert (
        Counter((row.doc_id, len(row.text.split())) for row in mixed_df.collect())
        == expected_counts
    )
    assert mix.documents("order").columns == [*mixed_df.columns, "order"]
    plan = get_physical_plan(mix.per_document())
    assert not any(operator in plan for operator in ("Python", "Arrow", "NestedLoop"))


def test_blocks_depend_only_on_rows_and_seed(spark, mix, rows, tiny_tasks):
    def collect_blocks(seed):
        docs = create_documents_df(spark, rows[::-1]).repartition(7)
        return collect_rows(
            mix_sources(docs, (5, 2, 1), 1.5, block_words=16, seed=seed).blocks()
        )

    assert collect_rows(mix.blocks()) == collect_blocks(0) != collect_blocks(1)


def test_named_weights_with_excess_volume_are_capped_at_max_epochs(spark):
    docs = create_documents_df(
        spark, [(1, "w " * 10, "a"), (2, "w " * 20, None), (3, "w " * 30, "unlisted")]
    )
    result = mix_sources(docs, {"a": 1, None: 0.1}, volume=9, max_epochs=3)
    assert collect_rows(result.per_document(), "doc_id", "taken") == Counter(
        [(1, 30), (2, 60), (3, 0)]
    )


@pytest.mark.parametrize("few", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, few):
    result_df = mix_sources(create_documents_df(spark, few), (1,)).per_document()
    assert collect_rows(result_df, "size", "target", "taken") == Counter(
        [(0, 0.0, 0)] * len(few)
    )


@pytest.mark.parametrize("n", [1, 2, 6, 100, 2310, 4096])
def test_golden_ratio_stride_produces_permutation(n):
    stride = compute_golden_ratio_stride(n)
    assert sorted(slot * stride % n for slot in range(n)) == list(range(n))
