"""End-to-end tests for the corpus queries. All credentials and notices here are fake test data."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import WORD_PATTERN, lowercase_ascii
from tests.llm.test_secret_scan import (
    find_secrets_brute_force as secrets_by_backtracking,
)
from tests.llm.test_simhash import compute_expected_clusters
from tests.support.books import read_rows
from tests.support.compare import assert_same_rows, to_multiset, collect_rows
from tieout.llm import queries
from tieout.llm.__main__ import main
from tieout.sql_definitions import build_query

TABLES = ("documents", "pages", "benchmark")
EDGE_CASE_TEXTS = [
    None,
    "",
    "12 !",
    "é CC-BY cc by; the MIT License, all rights reserved",
    f"😀 PassWd: 'made-up' ghp_{'X' * 36} {'ab' * 12}",
]


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the sf0.001 corpus tables with edge-case rows appended."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    shared_html = "é" * 500
    urls = [
        None,
        "no scheme",
        "HTTP://A.NET",
        "http://x@example.net:80/en/",
        "http://b.org/fr/",
    ]
    extra_rows = {
        "documents": [
            {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "pages": [
            {"page_id": -n, "url": u, "html": u and shared_html}
            for n, u in enumerate(urls, 1)
        ],
        "benchmark": [{"item_id": n, "text": "MIT license"} for n in (900, 1000)],
    }
    for name in TABLES:
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "url_verdicts", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), connection.sql(build_query(name))
    )


def test_near_duplicates(spark, data_dir, texts):
    expected = compute_expected_clusters(list(texts.items()))
    assert collect_rows(queries.near_duplicates(spark, data_dir)) == to_multiset(
        (doc_id, f"{simhash % 2**64:016x}", *component)
        for doc_id, simhash, *component in expected
    )


def test_secret_findings(spark, data_dir, texts):
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, data_dir).collect()
    }
    for doc_id, text in texts.items():
        spans = secrets_by_backtracking(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))
        assert list(findings[doc_id][1:5]) == [*counts, digest]
    assert findings[-5].spans == "assign:2:18,github:20:60,hex:61:85"


def test_license_findings(spark, data_dir, texts):
    phrases = {"gpl": "gnu general public license", "apache": "apache license"}
    phrases |= {"cc-by": "cc by", "mit": "mit license"}
    findings = {
        row.doc_id: row for row in queries.license_findings(spark, data_dir).collect()
    }
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(lowercase_ascii(text))
        label_by_offset = {
            offset: label
            for offset in range(len(words))
            for label, phrase in phrases.items()
            if " ".join(words[offset : offset + phrase.count(" ") + 1]) == phrase
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        assert findings[doc_id][1:6] == (
            len(words),
            len(label_by_offset),
            *offset_bounds,
            labels,
        )
    assert findings[-4][-2:] == ("all-rights-reserved,cc-by,mit", 0.25)
    assert findings[-1][-2:] == ("", 0)


def test_compression_bands_retain_all_good_docs_and_reject_over_a_third_of_bad(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    good_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"]
    }
    result_rows = (
        queries.compression_quality(spark, data_dir).filter("NOT base_failed").collect()
    )
    assert {row.kept for row in result_rows if row.doc_id in good_ids} == {True}
    bad_ids = {row["doc_id"] for row in read_rows(data_dir, "labels")} - good_ids
    kept_flags = [row.kept for row in result_rows if row.doc_id in bad_ids]
    assert kept_flags.count(False) > len(kept_flags) / 3


def test_source_mix_samples_150_percent_of_corpus(spark, data_dir, texts):
    result = queries.source_mix(spark, data_dir).toArrow().to_pydict()
    assert sorted(result["doc_id"]) == sorted(texts)
    assert sum(result["taken"]) == pytest.approx(1.5 * sum(result["size"]), abs=10)


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    rows = read_rows(samples / "sf0.01", "documents")
    labels = {
        r["doc_id"]: r["lang"]
        for r in rows
        if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "held out"} if row["doc_id"] in labels else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    held_out = (
        queries.language_predictions(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == labels.keys()
    assert {row.lang_pred for row in held_out} <= {*labels.values(), "und"}
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        labels
    )


def test_cli_writes_shards_and_manifest(spark, data_dir, texts, tmp_path):
    main(
        [
            "document_shards",
            data_dir,
            f"{tmp_path}/list",
            "--output-dir",
            f"{tmp_path}/shards",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/list"), "doc_id", "text_sha256"
    ) == to_multiset(
        (doc_id, None if text is None else sha256(text))
        for doc_id, text in texts.items()
    )


@pytest.mark.parametrize("name", queries.__all__)
def test_query_returns_one_row_for_all_null_row(spark, samples, tmp_path, name):
    for table in TABLES:
        schema = pq.read_schema(samples / "sf0.001" / f"{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}], schema), tmp_path / f"{table}.parquet"
        )
    assert len(getattr(queries, name)(spark, str(tmp_path)).collect()) == 1
