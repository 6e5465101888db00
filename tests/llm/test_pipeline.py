from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import collect_rows
from tieout.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string"
ITEM = generate_text(30, 1)
LONG = generate_text(60_000, 2)
CLEAN_ROWS = [
    (n, generate_text(3000, n), "en", ("a", "b", None)[n % 3]) for n in range(10, 40)
]
EDGE_CASE_ROWS = [
    (1, LONG, None, "b"),
    (None, generate_text(200, 3), None, "a"),
    (10, generate_text(90, 4), "", "a"),
]
EXPECTED_ROWS = CLEAN_ROWS + EDGE_CASE_ROWS
LOW_QUALITY_ROWS = [
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, "buy it now " * 200, "en", "a"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (50, CLEAN_ROWS[1][1].upper(), "en", "b"),
    (51, f"{LONG} more", "en", "a"),
]
CONTAMINATED_ROWS = [
    (5, f"{generate_text(100, 5)} {ITEM} {generate_text(100, 6)}", "en", "a")
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(
        [*LOW_QUALITY_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS, *EXPECTED_ROWS], SCHEMA
    )
    with_conflicting_columns(docs, "quality", "kept").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, data_dir))
    return outputs


def collect_documents(df) -> Counter:
    return collect_rows(df, "doc_id", "text", "lang", "source")


def test_each_filter_stage_drops_only_expected_rows(outputs):
    assert collect_documents(outputs["quality"]) == Counter(
        [*DUPLICATE_ROWS, *CONTAMINATED_ROWS, *EXPECTED_ROWS]
    )
    assert collect_documents(outputs["near_duplicates"]) == Counter(
        [*CONTAMINATED_ROWS, *EXPECTED_ROWS]
    )
    assert collect_documents(outputs["decontamination"]) == Counter(EXPECTED_ROWS)


def test_mixing_upsamples_high_weight_source_and_sharding_preserves_rows(outputs):
    mixed_counts = collect_documents(outputs["mixing"])
    assert mixed_counts.keys() <= set(EXPECTED_ROWS) and set(mixed_counts.values()) == {
        1,
        2,
    }
    assert {mixed_counts[row] for row in EXPECTED_ROWS if row[3] == "a"} == {2}
    assert collect_documents(outputs["sharding"]) == mixed_counts


def test_sharding_separates_adjacent_duplicates(spark, data_dir):
    duplicated_df = spark.range(20_000).selectExpr("id DIV 2 AS doc_id")
    ids = [
        row.doc_id
        for row in corpus_pipeline.shard(spark, duplicated_df, data_dir).collect()
    ]
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ids)) < 0.01 * len(
        ids
    )


def test_only_last_stage_adds_a_column(spark, data_dir, outputs):
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    *upstream_dtypes, final_dtypes = (docs.dtypes for docs in outputs.values())
    assert upstream_dtypes == [input_dtypes] * 4 and final_dtypes == [
        *input_dtypes,
        ("shard", "int"),
    ]


def test_end_to_end_run_is_reproducible(spark, data_dir, outputs):
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == collect_rows(
        outputs["sharding"]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).collect() == []
