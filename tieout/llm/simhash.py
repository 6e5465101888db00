"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if a variant of one, with up to
ceil(r / 2) bits flipped, equals a variant of the other with up to floor(r / 2). Each distinct
fingerprint therefore emits all variants within half the radius, equal variants are shuffled to the
same partition, and the colliding pairs are deduplicated and verified.

A radius of 3 produces 2,081 variants per fingerprint, so they are expanded one byte at a time.
Variants with the same byte prefix form a cell, and a fingerprint's variants in one cell are shuffled
as a single row (37 rows for a one-byte prefix) that the receiving task expands. A cell with too many
rows for one task is split by the next byte, if necessary down to individual variants, each of which
is shared by at most 2,081 fingerprints.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
)

from tieout.llm.rows import with_row_key, row_key, exclude_keys, deduplicate_by_key
from tieout.llm.texts import apply_text_udf
from tieout.operators.graphs import connected_components
from tieout.operators.skew import join_aggregate, broadcast_if_small
from tieout.session import rows_per_task, task_count
from tieout.workspace import materialize

_SEED = 42
_MAX_HAMMING_DISTANCE = 6
_SHINGLES_PER_BATCH = 1 << 15
_VARIANTS_PER_BATCH = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute a column's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    `shingle_words` forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: [_simhash(t, shingle_words) for t in texts], "long", text
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Clusters are the connected components formed by linking fingerprints within Hamming distance
    `max_bits`. `component_id` is the smallest `doc_id`, or null if all ids are null. Null and empty
    texts have fingerprint 0 and so share a component. Long texts are not truncated, and duplicate
    rows count separately. A bit that is set in exactly half the hashes is 0. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_bits).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept. Null ids sort last, and ties are broken by row hash.
    """
    members_df = materialize(
        _assign_components(docs, shingle_words, max_bits).filter("component_size > 1")
    )
    leader_counts_df = members_df.filter("key = leader").groupBy("key").count()
    retained_df = exclude_keys(
        with_row_key(docs, "text"), members_df.filter("key != leader")
    )
    return deduplicate_by_key(retained_df, leader_counts_df.filter("count > 1")).select(
        "doc.*"
    )


def build_fingerprint_edges(fingerprints_df: DataFrame, max_bits: int = 3) -> DataFrame:
    """Build edges (`a`, `b`) between distinct `fingerprint` values, with the same connectivity as
    all pairs within `max_bits`. Each cell emits a spanning forest rather than every pair.
    """
    if not 0 <= max_bits <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_bits must be between 0 and {_MAX_HAMMING_DISTANCE}")
    spark = fingerprints_df.sparkSession
    pending_df = fingerprints_df.selectExpr("fingerprint", "0L AS cell")
    edge_dfs = []
    for cell_bits in range(8, 65, 8):
        variants_df = _expand_cell_prefix(
            pending_df, cell_bits, flips=(max_bits + 1) // 2
        )
        is_oversized = lit(cell_bits < 64) & (col("count") > rows_per_task(spark))
        oversized_df = (
            variants_df.groupBy("cell").count().filter(is_oversized).select("cell")
        )
        oversized_df = broadcast_if_small(materialize(oversized_df))
        cells_df = variants_df.join(oversized_df, "cell", "anti").repartition(
            task_count(spark), "cell"
        )
        edge_dfs.append(_build_cell_edges(cells_df, cell_bits, max_bits))
        if oversized_df.isEmpty():
            break
        pending_df = variants_df.join(oversized_df, "cell", "semi")
    return reduce(DataFrame.unionByName, edge_dfs)


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's `leader` key and size."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    keyed_df = materialize(docs.select(row_key("text"), fingerprint_col))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints_df = keyed_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), expr("count(*) n")
    )
    fingerprints_df = materialize(
        fingerprints_df.repartition(task_count(docs.sparkSession))
    )

    roots_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_bits), group=[]
    )
    labeled_df = fingerprints_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_df = labeled_df.withColumn("root", coalesce("root", "fingerprint"))
    components_df = labeled_df.groupBy("root").agg(
        F.min("first").key.alias("leader"), F.sum("n").alias("component_size")
    )
    assignments_df = join_aggregate(
        labeled_df.select("fingerprint", "root"), components_df, ["root"]
    )
    return keyed_df.join(assignments_df.drop("root"), "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _flip_masks(n_bits: int, flips: int) -> np.ndarray:
    """Return every `n_bits`-wide bitmask with at most `flips` bits set."""
    bits = [1 << bit for bit in range(n_bits)]
    combinations = (itertools.combinations(bits, count) for count in range(flips + 1))
    return np.fromiter(map(sum, itertools.chain.from_iterable(combinations)), np.uint64)


def _expand_cell_prefix(cells_df: DataFrame, cell_bits: int, flips: int) -> DataFrame:
    """Extend each `cell` with every variant of the next fingerprint byte within the remaining flips."""
    bit_offset = cell_bits - 8
    used_flips = bit_count(expr(f"cell ^ (fingerprint & {(1 << bit_offset) - 1}L)"))
    masks = array(*(lit(_flip_masks(8, flips - n).tolist()) for n in range(flips + 1)))
    next_byte_expr = f"(shiftright(fingerprint, {bit_offset}) & 255) ^ mask"
    return cells_df.withColumn("mask", explode(masks[used_flips])).selectExpr(
        "fingerprint", f"cell | shiftleft({next_byte_expr}, {bit_offset}) AS cell"
    )


def _build_cell_edges(cells_df: DataFrame, cell_bits: int, max_bits: int) -> DataFrame:
    outer_radius = (max_bits + 1) // 2
    inner_radius = max_bits // 2
    masks = [_flip_masks(64 - cell_bits, flips) for flips in range(outer_radius + 1)]

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        signed = np.sort(cell["fingerprint"].to_numpy())
        unsigned = signed.view(np.uint64)
        prefix_diff = (signed ^ cell["cell"][0].as_py()).view(np.uint64) << (
            64 - cell_bits
        )
        generate_variants = partial(
            _generate_variants,
            unsigned >> cell_bits,
            np.bitwise_count(prefix_diff),
            masks,
        )
        roots = np.arange(len(unsigned))
        for left, right in _find_colliding_pairs(
            generate_variants(inner_radius), generate_variants(outer_radius)
        ):
            is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_bits
            roots = _union_components(roots, left[is_match], right[is_match])
        is_non_root = signed != signed[roots]
        return pa.table({"a": signed[is_non_root], "b": signed[roots[is_non_root]]})

    return cells_df.groupBy("cell").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _generate_variants(
    rests: np.ndarray, spent: np.ndarray, masks: list[np.ndarray], flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a cell's variants within `flips` bits, in batches of (indices, variants per index).

    `rests` holds each fingerprint's bits beyond the cell prefix, and `spent` the number of bits
    already flipped in that prefix.
    """
    for used_flips in range(flips + 1):
        indices = np.flatnonzero(spent == used_flips)
        suffix_masks = masks[flips - used_flips]
        batch_size = max(_VARIANTS_PER_BATCH // len(suffix_masks), 1)
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            yield batch_indices, rests[batch_indices, None] ^ suffix_masks


def _find_colliding_pairs(
    inner_batches: Iterator, outer_batches: Iterator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct index pairs of fingerprints whose outer and inner variants collide.

    One fingerprint per inner variant is enough, since all that share it are within range of each
    other and also collide with it. Collisions are detected by hash, so callers must verify the pairs.
    """
    flattened = [
        (np.repeat(indices, batch.shape[1]), batch.ravel())
        for indices, batch in inner_batches
    ]
    if not flattened:
        return
    inner_indices, variants = map(np.concatenate, zip(*flattened))
    variants, first_positions = np.unique(variants, return_index=True)
    hash_bits = min(len(variants).bit_length() + 6, 26)

    def hash_to_bucket(values: np.ndarray) -> np.ndarray:
        return (values * _HASH_MULTIPLIER >> (64 - hash_bits)).view(np.int64)

    occupied = np.zeros(1 << hash_bits, bool)
    occupied[hash_to_bucket(variants)] = True
    for indices, batch in outer_batches:
        hits = np.flatnonzero(occupied[hash_to_bucket(batch.ravel())])
        candidates = inner_indices[
            first_positions.take(
                variants.searchsorted(batch.ravel()[hits]), mode="clip"
            )
        ]
        pairs = np.unique(indices[hits // batch.shape[1]] << 32 | candidates)
        yield pairs >> 32, pairs & 0xFFFFFFFF


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
