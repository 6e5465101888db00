"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass. The model is a log-probability matrix
whose size is independent of the corpus size. It is broadcast to the executors, and texts are scored
in batches as the rows of a sparse matrix.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tieout.llm.texts import batch_by_size, apply_text_udf

UNDETERMINED = "und"

# Caps the model (languages x buckets) at 64 MB of log-probabilities.
_MAX_CELLS = 1 << 24
_CHARS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_BYTES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to `longest`, hashed into 2 ** `hash_bits` buckets.

    Texts are lowercased, and ASCII digits and punctuation are replaced with spaces.
    """

    longest: int = 4
    hash_bits: int = 16

    def sparse_rows(
        self, texts: Iterable[bytes]
    ) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, row offsets, buckets). Long texts span multiple rows."""
        overlap = self.longest - 1
        for batch in batch_by_size(
            self._pieces(texts), _CHARS_PER_BATCH, lambda row: len(row[1])
        ):
            text_ids, chunks = zip(*batch)
            ends = np.cumsum([len(chunk) for chunk in chunks])
            joined = "".join(chunks) + " " * overlap
            code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            overlap_positions = ends[:, None] - np.arange(overlap) - 1
            starts = np.delete(np.arange(ends[-1]), overlap_positions.ravel())
            hashes = np.zeros(len(starts), np.uint32)
            buckets = np.empty((len(starts), self.longest), np.intp)
            for offset in range(self.longest):
                hashes = (hashes ^ code_points[offset:].take(starts)) * _HASH_MULTIPLIER
                buckets[:, offset] = hashes >> (32 - self.hash_bits)
            yield list(text_ids), starts.searchsorted(
                [0, *ends[:-1]]
            ) * self.longest, buckets.ravel()

    def _pieces(self, texts: Iterable[bytes]) -> Iterator[tuple[int, str]]:
        """Split texts into chunks that overlap so each n-gram fits in the chunk where it starts."""
        overlap = self.longest - 1
        for text_id, text in enumerate(texts):
            normalized = (
                " " + text.translate(_LETTER_BYTES).decode(errors="replace").lower()
            )
            padded = normalized + " " * overlap
            for start in range(0, len(normalized), _CHARS_PER_BATCH):
                yield text_id, padded[start : start + _CHARS_PER_BATCH + overlap]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, each with a log prior and a row of log-probabilities."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of all rows with a `lang` and a letter, including duplicates."""
    labelled = docs.select("lang", "text").dropna(subset="lang")
    n_buckets = 1 << features.hash_bits
    max_languages = _MAX_CELLS // n_buckets
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"Over {max_languages} languages need fewer hash bits")

    # Each label's row has one count per bucket, followed by the label's document count.
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(labels), n_buckets + 1), np.int64)
        for batch in batches:
            for label in batch["lang"].unique().to_pylist():
                label_counts = totals[labels.index(label)]
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                label_counts[-1] += len(texts)
                for _, _, buckets in features.sparse_rows(
                    text.as_py() for text in texts
                ):
                    label_counts[:-1] += np.bincount(buckets, minlength=n_buckets)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals.take(nonzero_cells)})

    examples = labelled.filter(_has_letter()).withColumn(
        "text", col("text").cast("binary")
    )
    cells = examples.mapInArrow(count_ngrams, "cell long, n long").groupBy("cell")
    cell_counts = cells.agg(F.sum("n")).toArrow()
    totals = np.zeros((len(labels), n_buckets + 1))
    totals.put(*(column.to_numpy() for column in cell_counts.columns))

    has_examples = totals[:, -1] > 0
    counts = totals[has_examples, :-1] + smoothing
    n_texts = totals[has_examples, -1]
    return LanguageModel(
        features,
        tuple(itertools.compress(labels, has_examples)),
        np.log(n_texts / n_texts.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` column: the most likely `lang` of the full `text` and its posterior `score`.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the first
    language in sort order. Null texts and texts without letters get `und` with a score of 0, as do
    all texts if the model is empty. An existing `language` column is overwritten, other columns
    pass through, and empty input produces empty output.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn("language", undetermined)
    features = model.features
    languages = model.languages
    log_priors = model.log_priors
    log_probs = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: list[bytes]) -> list[tuple[str, float]]:
        scores = np.repeat(log_priors[:, None], len(texts), axis=1)
        for text_ids, row_offsets, buckets in features.sparse_rows(texts):
            for score, weights in zip(scores, log_probs.value):
                np.add.at(
                    score, text_ids, np.add.reduceat(weights.take(buckets), row_offsets)
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [
            (languages[best], p) for best, p in zip(scores.argmax(axis=0), posteriors)
        ]

    predicted = apply_text_udf(predict, "lang string, score double", "text")
    return docs.withColumn(
        "language", when(_has_letter(), predicted).otherwise(undetermined)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
