"""Benchmark decontamination using a set-similarity join with prefix filtering.

Each benchmark item is split into sliding word windows, each represented as a set of shingles. A
document span that contains `needed` of a window's n shingles must contain at least one of any
n - needed + 1 of them. Only that many, the rarest in the corpus, are joined: the window's prefix.
Length and positional filters prune the candidates, and the rest are verified against the text.

The corpus is scanned once. A bounded-size Bloom filter drops shingles that are not in the benchmark
before the joins; its false positives are harmless because they match nothing in the joins.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    to_json,
    transform,
    unhex,
)

from tieout.llm.rows import with_row_key, row_key, exclude_keys
from tieout.llm.texts import apply_text_udf, tokenize_column, plain_words
from tieout.operators.skew import join_aggregate, broadcast_if_small
from tieout.workspace import materialize

# One 64-bit block per shingle, capped at 32 MB. Hitting the cap only adds false positives.
_MOST_FILTER_BLOCKS = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN_SCHEMA = """n_words long, sightings array<struct<
    shingle string, at long, n_near long, context string, context_at long>>"""


@dataclass(frozen=True)
class ContaminationResult:
    """The result of `find_contamination`.

    Any number of items can share a window, e.g. when all start with the same instruction. Matches
    therefore reference a window's items by a digest, `item_set`, and the item ids are joined last.
    """

    scanned: DataFrame
    matches: DataFrame
    item_sets: DataFrame

    def spans(self) -> DataFrame:
        """Return one row per span and window: `doc_id`, zero-based `first_word`, `span_words`, the
        window's `wording`, its `containment` in the span, and the `item_ids` that contain it.
        """
        spans = join_aggregate(self.matches, self.item_sets, ["item_set"])
        return spans.select("key.doc_id", "*").drop("key", "item_set")

    def per_document(self) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (words in any span) and `item_ids` per input row."""
        word_positions = expr("sequence(first_word, first_word + span_words - 1)")
        hits = self.matches.groupBy("key").agg(
            size(_collect_array_union(word_positions)).cast("long").alias("n_hit"),
            sort_array(collect_set("item_set")).alias("item_sets"),
        )
        hits = materialize(hits.withColumn("combination", _hash_array("item_sets")))
        combinations = hits.select("combination", "item_sets").distinct()
        exploded = combinations.select(
            "combination", explode("item_sets").alias("item_set")
        )
        items = (
            join_aggregate(exploded, self.item_sets, ["item_set"])
            .groupBy("combination")
            .agg(sort_array(_collect_array_union("item_ids")).alias("item_ids"))
        )
        doc_hits = join_aggregate(self.scanned, hits, ["key"], "left")
        return join_aggregate(doc_hits, items, ["combination"], "left").selectExpr(
            "key.doc_id",
            "n_words",
            "zeroifnull(n_hit) n_hit",
            "ifnull(item_ids, array()) item_ids",
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> ContaminationResult:
    """Find all document spans that contain a window from `benchmark` (`item_id`, `text`).

    An item shorter than `window_words` forms a single window. A span has the length of its window,
    or of the document if that is shorter, and must contain at least `min_containment` of the
    window's distinct shingles. 1.0 requires an exact match. ASCII case and punctuation are ignored.

    Null and empty texts have no words and never match; long texts are not truncated. Rows with a
    null or duplicate `doc_id` are evaluated independently. Rows sharing an `item_id` are one item,
    and items with a null id still match but report no id. Other columns are ignored. Empty `docs`
    produces no rows, and an empty benchmark produces no hits.
    """
    if not (0 < shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "Need 0 < shingle_words <= window_words and 0 < min_containment <= 1"
        )
    windows = _build_benchmark_windows(benchmark, window_words)
    shingles = materialize(_explode_window_shingles(windows, shingle_words))
    scanned = materialize(
        _scan_documents(docs, shingles, reach=window_words - shingle_words)
    )
    bloom_hits = scanned.select("key", "n_words", inline("sightings"))
    prefixes = materialize(
        _select_prefix_shingles(shingles, bloom_hits, min_containment)
    )
    candidates = bloom_hits.join(broadcast_if_small(prefixes), "shingle")
    exact_match = min_containment == 1
    matches = _verify_spans(
        _prune_candidates(candidates, exact_match), shingle_words, exact_match
    )
    item_sets = windows.select("item_set", "item_ids").distinct()
    return ContaminationResult(scanned.select("key", "n_words"), matches, item_sets)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    result = find_contamination(docs, benchmark, **options)
    return exclude_keys(with_row_key(docs, "text"), result.matches).select("doc.*")


def _collect_array_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _hash_array(array_col: str) -> Column:
    """Return a 128-bit digest of an array column."""
    return unhex(substring(sha2(to_json(array_col), 256), 1, 32))


def _word_ngrams(words_col: str, length: int) -> Column:
    """Return all `length`-word n-grams as strings. A shorter array yields a single string."""
    starts = sequence(lit(1), greatest(size(words_col) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, length), " ")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's `wording`, its `item_ids` and their digest, `item_set`."""
    items = benchmark.select("item_id", tokenize_column("text").alias("words"))
    return (
        items.filter("size(words) > 0")
        .select(
            "item_id", explode(_word_ngrams("words", window_words)).alias("wording")
        )
        .groupBy("wording")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", _hash_array("item_ids"))
    )


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per window and shingle, with the shingle's first `offset` in the window."""
    windows = (
        windows.withColumn("words", split("wording", " "))
        .withColumn("in_order", _word_ngrams("words", shingle_words))
        .withColumn("shingles", array_distinct("in_order"))
    )
    return windows.withColumn("shingle", explode("shingles")).selectExpr(
        "wording",
        "item_set",
        "shingles",
        "shingle",
        "size(words) AS window_length",
        "size(split(shingle, ' ')) AS shingle_length",
        "array_position(in_order, shingle) - 1 AS offset",
    )


def _select_prefix_shingles(
    shingles: DataFrame, bloom_hits: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which is in every matching span."""
    frequencies = bloom_hits.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("wording").orderBy(
        asc_nulls_first("frequency"), "shingle"
    )
    return (
        join_aggregate(shingles, frequencies, ["shingle"], "left")
        .withColumn("needed", ceil(F.round(size("shingles") * min_containment, 9)))
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= size(shingles) - needed + 1 AND frequency > 0")
        .drop("rank", "frequency")
    )


def _prune_candidates(candidates: DataFrame, exact_match: bool) -> DataFrame:
    """Apply the length and positional filters, and add each candidate span's `first_word`."""
    length_filter = "n_words - shingle_length + 1 >= needed"
    positional_filter = "n_near >= needed"
    exact_start = "array(at - offset)"
    all_starts = "sequence(at + shingle_length - window_length, at)"
    return (
        candidates.filter(f"{length_filter} AND {positional_filter}")
        .withColumn(
            "first_word", explode(expr(exact_start if exact_match else all_starts))
        )
        .filter("first_word BETWEEN 0 AND greatest(n_words - window_length, 0)")
    )


def _verify_spans(spans: DataFrame, shingle_words: int, exact_match: bool) -> DataFrame:
    words = expr(
        "slice(split(context, ' '), first_word - context_at + 1, window_length)"
    )
    n_shared = size(array_intersect("shingles", _word_ngrams("span", shingle_words)))
    match_condition = (
        "array_join(span, ' ') = wording" if exact_match else "shared >= needed"
    )
    return (
        spans.withColumn("span", words)
        .withColumn("shared", n_shared)
        .filter(match_condition)
        .selectExpr(
            "key",
            "first_word",
            "size(span) AS span_words",
            "wording",
            "shared / size(shingles) AS containment",
            "item_set",
        )
        .distinct()
    )


def _scan_documents(docs: DataFrame, shingles: DataFrame, reach: int) -> DataFrame:
    """Count each document's words and list its shingles that pass the benchmark Bloom filter."""
    n_shingles, lengths = shingles.agg(
        count("*"), collect_set("shingle_length")
    ).first()
    n_blocks = min(1 << n_shingles.bit_length(), _MOST_FILTER_BLOCKS)
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(shingles, n_blocks)
    )
    scan = apply_text_udf(
        lambda texts: _probe_bloom_filter(texts, bloom.value, lengths, reach),
        _SCAN_SCHEMA,
        "text",
    )
    return docs.select(row_key("text"), scan.alias("scan")).select("key", "scan.*")


def _build_bloom_filter(shingles: DataFrame, n_blocks: int) -> np.ndarray:
    def get_positions(texts: list[bytes]) -> list[tuple[int, int]]:
        hashes = [
            _hash_ngrams(_hash_words([w]), len(w)) for w in map(bytes.split, texts)
        ]
        block_ids, masks = _get_bloom_positions(np.concatenate(hashes), n_blocks)
        return list(zip(block_ids.tolist(), masks.view(np.int64).tolist()))

    positions = shingles.select(
        apply_text_udf(get_positions, "block long, bits long", "shingle").alias(
            "placed"
        )
    )
    block_masks = (
        positions.groupBy("placed.block")
        .agg(bit_or("placed.bits").alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(
    texts: list[bytes], blocks: np.ndarray, lengths: Sequence[int], reach: int
) -> list:
    """Return each text's word count and Bloom filter hits. `n_near` is an upper bound on the hits
    within `reach` words. `context` stores those words so later steps do not need the full text.
    """
    tokenized = [plain_words(text) for text in texts]
    starts = np.cumsum([0, *map(len, tokenized)])
    hashes = _hash_words(tokenized)
    results = [(len(words), []) for words in tokenized]
    for length in lengths:
        block_ids, masks = _get_bloom_positions(
            _hash_ngrams(hashes, length), len(blocks)
        )
        hits = np.flatnonzero(blocks[block_ids] & masks == masks)
        text_ids = starts.searchsorted(hits, "right") - 1
        nearby_counts = hits.searchsorted(hits + reach, "right") - hits.searchsorted(
            hits - reach
        )
        for text_id, pos, n_near in np.column_stack(
            [text_ids, hits - starts[text_ids], nearby_counts]
        ).tolist():
            words, context_start, end = (
                tokenized[text_id],
                max(pos - reach, 0),
                pos + length,
            )
            if end <= len(words):
                shingle = b" ".join(words[pos:end])
                context = b" ".join(words[context_start : end + reach])
                results[text_id][1].append(
                    (shingle, pos, n_near, context, context_start)
                )
    return results


def _hash_words(texts: list[list[bytes]]) -> np.ndarray:
    words = itertools.chain.from_iterable(texts)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, length):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return hashes


def _get_bloom_positions(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and its bitmask, which has up to six bits set."""
    masks = np.zeros_like(hashes)
    for shift in range(28, 64, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return hashes.view(np.int64) & (n_blocks - 1), masks
