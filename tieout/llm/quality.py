"""Text quality filtering based on compression ratio bands.

Prose of a given length has a predictable compression ratio. Repetitive text falls far below that
band, and encoded or random data falls above it. The ratio is computed for the whole text and for
each fixed-size chunk, since a mixture of both kinds can look like prose on average.

The default bands accept any kind of prose. `fit_compression_floors` narrows them to a given corpus,
which also detects text that is merely padded, such as words separated by runs of symbols.
"""

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, posexplode_outer, xxhash64

from tieout.llm.texts import apply_text_udf

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + _CONTINUATION_BYTES
_LENGTH_BUCKETS_PER_DOUBLING = 4
_COPY_KEYS, _HASHES_PER_KEY = 8, 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, band string, ratio double, n_chunks long,
    n_repetitive_chunks long, n_incompressible_chunks long"""


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-raw size ratios for texts of at least `from_bytes`."""

    from_bytes: int
    lowest: float
    highest: float


# Ratios at Zstandard level 3. The bands are wide enough for two-byte scripts, which compress best,
# and for ideographs, which compress worst. Very short texts do not compress at all.
COMPRESSION_BANDS = (
    CompressionBand(0, 0.35, math.inf),
    CompressionBand(256, 0.32, 0.97),
    CompressionBand(512, 0.28, 0.88),
    CompressionBand(1024, 0.24, 0.78),
    CompressionBand(2048, 0.20, 0.72),
    CompressionBand(8192, 0.16, 0.66),
    CompressionBand(65536, 0.12, 0.60),
)


class Peers(NamedTuple):
    """Grouping key for texts expected to compress similarly: a `length` bucket and the average
    character `width` in half bytes. There are fewer than a thousand peer groups."""

    width: int
    length: int

    @classmethod
    def of(cls, data: bytes) -> "Peers":
        """Return the peer group of a UTF-8 text or chunk."""
        n_bytes = max(len(data), 1)
        n_characters = len(data.translate(None, _CONTINUATION_BYTES))
        width = round(2 * min(n_bytes / max(n_characters, 1), 4))
        return cls(width, int(_LENGTH_BUCKETS_PER_DOUBLING * math.log2(n_bytes)))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text needs `min_words`, with at most `max_repeat_percent` of them in
    repeated trigrams. Its compression ratio must be within its band, and at most `max_chunk_percent`
    of its chunks may be outside theirs. `floors` raises the band's lower bound per peer group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_chunk_percent: int = 30
    level: int = 3
    floors: Mapping[Peers, float] = field(default_factory=dict)

    def __post_init__(self):
        lengths = [band.from_bytes for band in self.bands]
        if (
            lengths[:1] != [0]
            or lengths != sorted(set(lengths))
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "Bands must ascend from 0 bytes, and chunks must not be empty"
            )

    def band_for(self, n_bytes: int) -> CompressionBand:
        """Return the band for a text or chunk of the given length."""
        return self.bands[
            bisect.bisect(self.bands, n_bytes, key=lambda band: band.from_bytes) - 1
        ]

    def locate(self, data: bytes, ratio: float) -> str:
        """Classify a text or chunk as `inside`, `repetitive` or `incompressible` by its ratio."""
        band = self.band_for(len(data))
        if ratio < max(band.lowest, self.floors.get(Peers.of(data), 0)):
            return "repetitive"
        return "inside" if ratio <= band.highest else "incompressible"


def fit_compression_floors(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.05,
    min_texts: int = 30,
) -> QualityRules:
    """Return `rules` with `floors` fitted to the ratios of the deduplicated texts within its bands.

    Each peer group gets Tukey's outer fence: its first quartile minus `iqr_multiplier` interquartile
    ranges or `min_margin` of that quartile, whichever is larger. Its floor is the minimum fence of
    its own and the adjacent length buckets, so many similar texts of similar length cannot raise it.
    A diverse corpus thus gets low floors. Fit different content, such as code and prose, separately.

    A bucket with fewer than `min_texts` is pooled with the nearest buckets of the same character
    width until it has enough texts or none remain. Their ratios are first rescaled to its fitted
    median. Each width gets floors for all lengths up to its longest text, unless it has only one.

    Each group of exact or near duplicates counts once, null and empty texts are excluded, and long
    texts are not truncated. Other columns are ignored, and empty input produces no floors.
    """
    deduplicated_df = _get_deduplicated_ratios(docs, replace(rules, floors={}))
    # Rounding bounds the number of rows collected to the driver, regardless of table size.
    ratio_counts_df = deduplicated_df.groupBy(
        *Peers._fields, F.round("ratio", 3)
    ).count()
    histograms_by_width = defaultdict(lambda: defaultdict(Counter))
    for width, length, ratio, n_texts in ratio_counts_df.collect():
        histograms_by_width[width][length][ratio] = n_texts

    floors = {}
    for width, histograms in histograms_by_width.items():
        if sum(map(Counter.total, histograms.values())) == 1:
            continue
        fences = [
            q1 - max(iqr_multiplier * (q3 - q1), min_margin * q1)
            for q1, q3 in _compute_pooled_quartiles(histograms, min_texts)
        ]
        for length in range(len(fences)):
            floors[Peers(width, length)] = min(fences[max(length - 1, 0) : length + 2])
    return replace(
        rules, floors={peers: floor for peers, floor in floors.items() if floor > 0}
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a `quality` struct with text metrics, compression metrics and the `kept` flag.

    `base_failed` is true if a text has too few words or too many repeated words. `band` is `inside`,
    `repetitive` or `incompressible`, with inclusive bounds. `kept` is true if the text is `inside`
    and passes the base checks. Null and empty texts have zero counts and a null ratio and band, and
    are not kept. Each row is evaluated independently and in full, including duplicates. An existing
    `quality` column is replaced, other columns pass through, and empty input returns no rows.
    """
    return docs.withColumn("quality", _build_quality_column(rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`, unchanged."""
    return docs.filter(_build_quality_column(rules).kept)


def _compute_pooled_quartiles(
    histograms: Mapping[int, Counter], min_texts: int
) -> Iterator[list[float]]:
    """Yield the first and third quartiles for every length bucket from 0 to the largest present."""
    medians = _fit_isotonic_medians(histograms)
    for length, median in enumerate(medians):
        pooled = Counter()
        for distance in range(len(medians)):
            for neighbor in {length - distance, length + distance} & histograms.keys():
                scale = median / medians[neighbor]
                pooled.update(
                    {ratio * scale: n for ratio, n in histograms[neighbor].items()}
                )
            if pooled and pooled.total() >= min_texts:
                break
        yield _compute_weighted_quantiles(pooled, 0.25, 0.75)


def _fit_isotonic_medians(histograms: Mapping[int, Counter]) -> list[float]:
    """Fit a non-increasing curve of median ratios over the length buckets, starting at 0.

    Longer texts compress better, so buckets that violate this order are pooled into one median. This
    keeps an outlier that is alone in its bucket from setting the baseline there. Empty buckets are
    backfilled from the next longer one.
    """
    blocks = []
    for length in sorted(histograms):
        pooled = histograms[length]
        while blocks and _compute_weighted_quantiles(
            blocks[-1][1], 0.5
        ) < _compute_weighted_quantiles(pooled, 0.5):
            pooled = pooled + blocks.pop()[1]
        blocks.append((length, pooled))
    medians = []
    for length, pooled in blocks:
        medians += _compute_weighted_quantiles(pooled, 0.5) * (
            length + 1 - len(medians)
        )
    return medians


def _compute_weighted_quantiles(counts: Counter, *probabilities: float) -> list[float]:
    """Compute exact quantiles from value counts, using linear interpolation."""
    values = np.array(sorted(counts))
    cum_counts = np.cumsum([counts[value] for value in values])
    ranks = np.multiply(probabilities, cum_counts[-1] - 1)
    lower, upper = values[
        np.searchsorted(cum_counts, [np.floor(ranks), np.ceil(ranks)], "right")
    ]
    return (lower + (upper - lower) * (ranks % 1)).tolist()


def _get_deduplicated_ratios(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the peer group and `ratio` of one in-band text per group of near duplicates."""

    def compute_features(texts: list[bytes]) -> list[tuple]:
        return [
            (
                *Peers.of(t),
                r,
                _compute_minhash_keys(t) if rules.locate(t, r) == "inside" else None,
            )
            for t, r in zip(texts, map(_make_compression_ratio_fn(rules.level), texts))
        ]

    features = apply_text_udf(
        compute_features,
        "width int, length int, ratio double, keys array<long>",
        "text",
    )
    features_df = docs.select(
        xxhash64("text").alias("digest"), features.alias("measured")
    )
    columns = ["digest", *Peers._fields, "ratio"]
    # With an inner explode, Spark would add a filter that evaluates the UDF again for every text.
    exploded_df = features_df.select("digest", "measured.*").select(
        *columns, posexplode_outer("keys")
    )
    by_key = exploded_df.filter("col IS NOT NULL").groupBy("pos", "col")
    first_per_key_df = by_key.agg(
        *(min_by(name, "digest").alias(name) for name in columns)
    )
    # A near duplicate can have some unique keys, so a text must rank first for all of its keys.
    return (
        first_per_key_df.groupBy(*columns)
        .count()
        .filter(col("count") == _COPY_KEYS)
        .drop("count")
    )


def _compute_minhash_keys(text: bytes) -> list[int]:
    """Compute MinHash keys over 16-byte shingles. Near duplicates almost certainly share a key."""
    padded = text.ljust(16)
    half_shingles = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = _mix_hash_bits(_mix_hash_bits(half_shingles[:-8]) + half_shingles[8:])
    empty_bin = np.iinfo(np.uint64).max
    signature = np.full(_COPY_KEYS * _HASHES_PER_KEY, empty_bin, np.uint64)
    np.minimum.at(signature, (hashes % len(signature)).view(np.int64), hashes)
    # Fill empty bins with the text's hash so that unrelated short texts do not match on them.
    signature[signature == empty_bin] = xxhash.xxh64_intdigest(text)
    return signature.reshape(_COPY_KEYS, -1).sum(axis=1).view(np.int64).tolist()


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


def _build_quality_column(rules: QualityRules) -> Column:
    def evaluate_batch(texts: list[bytes]) -> list[dict]:
        ratio_fn = _make_compression_ratio_fn(rules.level)
        metrics = (
            _compute_text_metrics(text, rules)
            | _compute_compression_metrics(text, rules, ratio_fn)
            for text in texts
        )
        return [
            m | {"kept": m["band"] == "inside" and not m["base_failed"]}
            for m in metrics
        ]

    return apply_text_udf(evaluate_batch, _QUALITY_SCHEMA, "text")


def _compute_text_metrics(text: bytes, rules: QualityRules) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = len(words)
    n_repeats = _count_repeated_words(words)
    too_many_repeats = 100 * n_repeats > rules.max_repeat_percent * n_words
    return {
        "n_words": n_words,
        "word_chars": len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeats,
        "base_failed": n_words < rules.min_words or too_many_repeats,
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3)))


def _make_compression_ratio_fn(level: int) -> Callable[[bytes], float]:
    """Return a function that computes the compressed-to-raw size ratio, or 0 for empty input."""
    compressor = zstandard.ZstdCompressor(level, write_content_size=False)
    return lambda data: len(compressor.compress(data)) / len(data) if data else 0.0


def _compute_compression_metrics(
    text: bytes, rules: QualityRules, ratio_fn: Callable[[bytes], float]
) -> dict:
    if not text:
        return {
            "n_chunks": 0,
            "n_repetitive_chunks": 0,
            "n_incompressible_chunks": 0,
            "band": None,
        }

    # The last chunk overlaps the previous one so that all chunks have the same size.
    text_ratio = ratio_fn(text)
    size = min(rules.chunk_bytes, len(text))
    starts = [*range(0, len(text) - size, size), len(text) - size]
    band = rules.locate(text, text_ratio)
    chunks = (text[start : start + size] for start in starts)
    chunk_bands = (
        [rules.locate(chunk, ratio_fn(chunk)) for chunk in chunks]
        if len(starts) > 1
        else [band]
    )
    n_repetitive = chunk_bands.count("repetitive")
    n_incompressible = chunk_bands.count("incompressible")
    if band == "inside" and 100 * (
        n_repetitive + n_incompressible
    ) > rules.max_chunk_percent * len(chunk_bands):
        band = "repetitive" if n_repetitive >= n_incompressible else "incompressible"
    return {
        "ratio": text_ratio,
        "n_chunks": len(chunk_bands),
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
        "band": band,
    }
