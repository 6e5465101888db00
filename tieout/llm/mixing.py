"""Weighted source mixing with a low-discrepancy schedule. No Python runs on executors.

Each source's documents are shuffled once per epoch, concatenated, and split into blocks with a
fixed word count. Slot i of the mix is assigned the golden-ratio point i / phi mod 1, which the
cumulative weights map to a source, and a source's k-th slot gets its k-th block. As a result, every
contiguous range of slots, not just the full mix, approximates the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.llm.rows import with_row_key, row_key, deduplicate_by_key
from tieout.llm.texts import word_count
from tieout.operators.skew import broadcast_if_small, add_running_totals
from tieout.session import task_count
from tieout.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_CONTENT_COLUMNS = ("text", "source")
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by `mix_sources`."""

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def blocks(self) -> DataFrame:
        """Return the layout of each `slot`: `n_words` of `doc_id` from `first_word`, placed at word
        offset `position` in the block, for the given `epoch`. All indices are zero-based.
        """
        columns = ("slot", "position", "key.doc_id", "epoch", "first_word", "n_words")
        return self.pieces.select(*columns)

    def per_document(self) -> DataFrame:
        """Return each document's `size`, sampled word count (`taken`) and source statistics."""
        sample_stats = self.pieces.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sizes.join(sample_stats, "key", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "source",
            "first_slot",
        )

    def documents(self, slot_column: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled. Texts are not truncated, even if a
        source's last block ends mid-text. If set, `slot_column` holds the sample's first slot.
        """
        deduped = deduplicate_by_key(
            with_row_key(self.docs, *_CONTENT_COLUMNS), self.sizes.filter("n_rows > 1")
        )
        samples = self.pieces.filter("first_word = 0").select("key", "slot")
        doc = (
            col("doc").withField(slot_column, col("slot"))
            if slot_column
            else col("doc")
        )
        return (
            deduped.join(samples.hint("shuffle_hash"), "key")
            .select(doc.alias("doc"))
            .select("doc.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the corpus word count, allocated to each `source` by weight.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over
    the sources in code point order, nulls last. Each source is capped at `max_epochs` epochs, and
    any shortfall is redistributed to the others. Each source meets its target to the nearest word.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows are deduplicated on id, source and text; other
    rows with a null or duplicate id count separately. The plan is deterministic given the rows and
    `seed`, as shuffle ties are broken by id. Other columns are ignored, and empty input produces an
    empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume) < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "Weights and volume must be 0 or more, and epochs and blocks 1 or more"
        )
    row_sizes = docs.select(
        row_key(*_CONTENT_COLUMNS), "source", word_count("text").alias("size")
    )
    sizes = materialize(
        row_sizes.groupBy("key", "source", "size").agg(count("*").alias("n_rows"))
    )

    sources = _allocate_quotas(_add_source_weights(sizes, weights), volume, max_epochs)
    sources = sources.selectExpr(
        "*", f"(quota + {block_words - 1}) DIV {block_words} AS n_blocks"
    )
    sources = materialize(
        add_running_totals(sources, [], ["source_no"], first_point="n_blocks")
    )
    source_lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    sizes = sizes.join(source_lookup, expr("source <=> name"))

    blocks = _build_shuffled_blocks(sizes, block_words, seed)
    return MixPlan(
        docs, sizes, blocks.join(_build_schedule(sources), ["source_no", "block"])
    )


def compute_golden_ratio_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near n / phi whose multiples visit each of n points once.

    This snaps the golden-ratio points to a grid, so each source gets its exact slot count.
    Discrepancy grows with the continued fraction terms of step / n, so their sum is minimized.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal - 200, 1), ideal + 200), key=lambda step: abs(step - ideal)
    )
    return min(
        (step for step in candidates if math.gcd(step, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _add_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    indexed = add_running_totals(sources, [], [asc_nulls_last("source")], source_no="1")
    return materialize(indexed.withColumn("weight", _get_source_weight(weights)))


def _get_source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit(list(map(float, weights)))[
            (col("source_no") % len(weights)).cast("int")
        ]
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _allocate_quotas(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count and its rounded value, `quota`, by water-filling.

    Sources saturate in order of capacity / weight. For each source, assuming all earlier ones are
    saturated gives the remaining words per unit of weight. The water level is the maximum of these.
    """
    sources = sources.withColumn("capacity", col("source_size") * max_epochs)
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    order_by = [expr("capacity / weight"), "source_no"]
    cumulative = add_running_totals(
        sources.filter("weight > 0"), [], order_by, full="capacity", gone="weight"
    )
    remaining_weight = greatest(lit(total_weight) - col("gone"), "weight")
    level = cumulative.agg(
        F.max((lit(total_words) * volume - col("full")) / remaining_weight)
    ).first()[0]
    target = least(col("capacity").cast("double"), col("weight") * (level or 0.0))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each `slot` to a source, with its rank among that source's slots as `block`."""
    spark = sources.sparkSession
    sources = sources.filter("n_blocks > 0")
    n_sources, n_slots = sources.agg(count("*"), zeroifnull(F.sum("n_blocks"))).first()
    n_points = max(n_slots, 1)
    point = f"bigint(CAST(id AS decimal(18, 0)) * {compute_golden_ratio_stride(n_points)} % {n_points})"
    slots = spark.range(n_slots, numPartitions=task_count(spark))

    # Bin the points, about one bin per source, to turn the range join into an equi-join.
    bin_size = n_points // max(n_sources, 1)
    bins = f"sequence(first_point DIV {bin_size}, (first_point + n_blocks - 1) DIV {bin_size})"
    source_ranges = sources.selectExpr(
        "source_no", "first_point", "n_blocks", f"explode({bins}) s"
    )
    assigned = (
        slots.selectExpr("id AS slot", f"{point} AS point")
        .join(broadcast_if_small(source_ranges), expr(f"point DIV {bin_size} = s"))
        .filter("point - first_point BETWEEN 0 AND n_blocks - 1")
    )
    return add_running_totals(
        assigned.select("source_no", "slot"), ["source_no"], ["slot"], block="1"
    )


def _build_shuffled_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled epochs into blocks, one row per document, epoch and block."""
    epochs = explode(expr("sequence(0, (quota - 1) DIV source_size)")).alias("epoch")
    samples = sizes.filter("size > 0 AND quota > 0").select(
        "source_no", "quota", "key", "size", epochs
    )
    samples = samples.withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    with_offsets = add_running_totals(
        samples, ["source_no"], ["epoch", "draw", "key"], start="size"
    )
    block_range = f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    return (
        with_offsets.filter("start < quota")
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn("block", explode(expr(block_range)))
        .withColumn("first", expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            "key",
            "epoch",
            f"first % {block_words} AS position",
            "first - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - first AS n_words",
        )
    )
