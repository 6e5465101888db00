"""Queries that run each operator with production settings on the full tables in a data directory."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    expr,
    least,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tieout.llm import settings
from tieout.llm.decontamination import find_contamination
from tieout.llm.language import identify_language, train_language_model
from tieout.llm.license_templates import FAMILY_TEMPLATES
from tieout.llm.licenses import find_licenses
from tieout.llm.mixing import mix_sources
from tieout.llm.quality import fit_compression_floors, evaluate_quality
from tieout.llm.secret_scan import GENERIC_RULES, find_secrets
from tieout.llm.sharding import write_shards
from tieout.llm.simhash import cluster_near_duplicates
from tieout.llm.urls import evaluate_urls, create_url_rules
from tieout.llm.warc import resolve_revisits, read_warc, write_warc
from tieout.session import tune_session
from tieout.workspace import new_temp_path, materialize

__all__ = [
    "benchmark_contamination",
    "compression_quality",
    "document_shards",
    "language_predictions",
    "license_findings",
    "near_duplicates",
    "secret_findings",
    "source_mix",
    "url_verdicts",
    "warc_round_trip",
]

# A match of this many consecutive words of a license is considered conclusive.
_MIN_CONCLUSIVE_WORDS = 12


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from a data directory."""
    tune_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items.

    `items_sha256` is the hash of the matched item ids, sorted as strings and joined by commas.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark, **settings.DECONTAMINATION)
    return contamination.per_document().select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(_concat_distinct_sorted(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        expr("n_hit > 0 AS contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(docs, **settings.NEAR_DUPLICATES)
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, without their text.

    The counts and `base_sha256` cover the generic rules. `spans` also includes the known formats.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, repetition and compression metrics, and its `kept` flag.

    The lower bounds of the bands are first fitted to the full table.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_compression_floors(docs)).select(
        "doc_id", "quality.*"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The base columns cover only license family names, while `labels` also includes full notices.
    `score` scales from 0 to 1 with the mandatory word count of the longest matching template.
    """
    scanned_df = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    family_matches = F.filter(
        "matches", lambda match: match.template_no < len(FAMILY_TEMPLATES)
    )
    raw_score = zeroifnull(array_max("matches.mandatory_words")) / _MIN_CONCLUSIVE_WORDS
    return scanned_df.select("doc_id", "licenses.*").select(
        "doc_id",
        "n_words",
        _count(family_matches).alias("n_base"),
        array_min(family_matches.first_word).alias("first_word"),
        array_max(family_matches.first_word).alias("last_word"),
        _concat_distinct_sorted(family_matches.label).alias("base_labels"),
        _concat_distinct_sorted("matches.label").alias("labels"),
        least(raw_score, lit(1.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and count the words sampled from each document."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), **settings.MIX
    ).per_document()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return evaluate_urls(pages, create_url_rules(spark, settings.URL_RULES)).select(
        "page_id", "url_filter.*"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards, then read back each document's shard, size and digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs, output_dir or new_temp_path(spark, "shards"), settings.NUM_SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        "shard",
        "bigint(octet_length(text)) text_bytes",
        "sha2(text, 256) text_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, then read back each record's metadata.

    A revisit record reports the payload size, digest and page id of the response it refers to.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = output_dir or new_temp_path(spark, "warc")
    index = write_warc(
        pages, warc_dir, dt.datetime.now(dt.UTC), settings.MIN_REVISIT_BYTES
    )
    records = read_warc(index, warc_dir).withColumn(
        "n_bytes", length("payload").cast("long")
    )
    records = materialize(records.drop("url", "payload"))
    return resolve_revisits(records, "page_id", "n_bytes").selectExpr(
        "page_id",
        "response.n_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the 75% that are not `held_out`."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _concat_distinct_sorted(values: Column | str) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
