"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Each result is materialized as Parquet before the next stage
starts, so losing an executor only requires recomputing tasks of the current stage.

Every stage preserves its input columns, regardless of their names, and returns an empty DataFrame
for empty input. Document text is never modified or truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand

from tieout.llm import settings
from tieout.llm.decontamination import drop_contaminated
from tieout.llm.mixing import mix_sources
from tieout.llm.quality import drop_low_quality, fit_compression_floors
from tieout.llm.queries import read_corpus_table
from tieout.llm.sharding import assign_shards, group_by_shard
from tieout.llm.simhash import drop_near_duplicates
from tieout.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is short (including null or empty), repetitive or incompressible.

    The compression floors are fitted on `docs`. Duplicate rows count once during fitting and get
    the same result. Only the text column is considered.
    """
    return drop_low_quality(docs, fit_compression_floors(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, **settings.NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Each row is evaluated on its own text, regardless of ID. Null and empty texts are retained.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, **settings.DECONTAMINATION)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning each zero, one or two times.

    Null counts as a separate source. Texts with no words are dropped and duplicate rows count once.
    """
    return mix_sources(docs, **settings.MIX).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `shard` and group rows by it. No rows are dropped; equal IDs share a shard.

    Rows are randomly ordered within each shard because copies of an upsampled document are adjacent
    in the input. Only the row order may differ between runs.
    """
    return group_by_shard(
        assign_shards(docs, settings.NUM_SHARDS), order=[rand(seed=0)]
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the mix with shard assignments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
