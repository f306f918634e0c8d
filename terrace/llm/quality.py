"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to
a small system of normal equations aggregated across partitions. Isotonic regression then calibrates
the ridge scores. It is fitted on leave-one-out scores, which have a closed form for ridge
regression, so both steps can use all labelled rows without target leakage.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import (
    run_start_mask,
    iter_chunks,
    offsets_to_row_indices,
    unique_per_row,
    row_sums,
)
from terrace.llm.documents import sanitized_text
from terrace.llm.gram import compute_gram_matrix
from terrace.llm.words import Words, encode_characters
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

CHARACTER_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "spaces",
    "line_breaks",
)
STATISTICS = (
    *CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "doubled_words",
    "distinct_words",
    "distinct_phrases",
)

# Common prose punctuation; all other punctuation is classified as symbols.
_PUNCTUATION = ".,;:'\"’，。、"
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
_MAX_Z_SCORE = 5
_SCORE_RANGE = (-0.5, 1.5)
_SCORE_DECIMALS = 3
_DEFAULT_SCORE = 0.5


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of each row's full text (0 for null or empty text)."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            statistics = _character_statistics(chunk["text"]) | _word_statistics(
                chunk["text"]
            )
            columns = {name: statistics[name].astype(np.float32) for name in STATISTICS}
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in STATISTICS)])
    return texts.mapInArrow(compute_statistics, schema)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
        z_scores = (values - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(batch))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights over Fourier features, with a probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Score each row of `compute_text_statistics` output.

        Returns `doc_id` and `score`, the probability that the document is of good quality.
        """

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw_scores = self.features(batch) @ self.weights
                scores = np.interp(raw_scores, self.knots, self.probabilities)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores.clip(0, 1)}
                )

        return statistics.mapInArrow(predict, "doc_id bigint, score double")


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on the `compute_text_statistics` rows that have `labels` (`doc_id`, `quality` 0 or 1).

    `bandwidth` is the kernel bandwidth, in corpus-wide standard deviations. Labels containing nulls
    are ignored, and multiple labels for one id are averaged. With no labels, every score is 0.5.
    """
    features = _sample_fourier_features(statistics, num_frequencies, bandwidth, seed)
    targets = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("int")).alias("target")
    )
    examples = materialize(
        statistics.join(prepare_skew_join(targets.dropna(), "doc_id"), "doc_id")
    )

    def features_with_target(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([features(batch), batch["target"].to_numpy()])

    gram_matrix = compute_gram_matrix(
        examples, features_with_target, features.width + 1
    )
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock after a fork, and PySpark forks.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    inverse = eigenvectors / (eigenvalues.clip(min=0) + reg_param) @ eigenvectors.T
    weights = inverse @ gram_matrix[:-1, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(batch)
            target = batch["target"].to_numpy()
            leverage = (design @ inverse * design).sum(axis=1)
            scores = (design @ weights - leverage * target) / (1 - leverage)
            # Round to limit the number of distinct scores collected to the driver.
            score_bins = scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS)
            yield pa.record_batch({"level": score_bins, "target": target})

    scored = examples.mapInArrow(score_leave_one_out, "level double, target double")
    bin_stats = sorted(
        scored.groupBy("level").agg(F.sum("target"), F.count("*")).collect()
    )
    knots, target_sums, counts = zip(*bin_stats or [(0.0, _DEFAULT_SCORE, 1)])
    return QualityModel(
        features, weights, np.array(knots), isotonic_means(target_sums, counts)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and return `doc_id` and a `score` from 0 to 1 for every row.

    Scores depend only on the text, so identical texts score the same; null is treated as empty.
    Rows with null or duplicate ids are scored normally, and other columns are ignored.
    """
    statistics = materialize(compute_text_statistics(docs))
    return fit_quality(statistics, labels).score(statistics)


def isotonic_means(sums: Sequence[float], counts: Sequence[int]) -> np.ndarray:
    """Fit a non-decreasing sequence to `sums / counts` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for total, count in zip(sums, counts):
        pool = np.array([total, count, 1], float)
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    totals, weights, pool_sizes = np.transpose(pools)
    return np.repeat(totals / weights, pool_sizes.astype(int))


def _sample_fourier_features(
    statistics: DataFrame, num_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    means, stddevs = statistics.select(
        F.array(*(F.zeroifnull(F.avg(name)) for name in STATISTICS)),
        F.array(*(F.zeroifnull(F.stddev_pop(name)) for name in STATISTICS)),
    ).first()
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), num_frequencies)
    )
    stddevs = np.where(np.isclose(stddevs, 0), 1, stddevs)
    return FourierFeatures(np.array(means), stddevs, frequencies)


def _character_class(character: str) -> int:
    if character.isspace():
        name = "line_breaks" if character == "\n" else "spaces"
    elif unicodedata.category(character)[0] in "LM":
        name = "capitals" if character.isupper() else "letters"
    elif character.isnumeric():
        name = "digits"
    else:
        name = "stops" if character in _PUNCTUATION else "symbols"
    return CHARACTER_CLASSES.index(name)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    classes, offsets = encode_characters(texts, _character_class)
    lengths = np.diff(offsets)
    num_classes = len(CHARACTER_CLASSES)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_classes + classes,
        minlength=len(texts) * num_classes,
    )
    # The square root stabilizes variance across rare and common classes.
    sqrt_ratios = np.sqrt(counts.reshape(-1, num_classes).T / np.maximum(lengths, 1))
    return {**dict(zip(CHARACTER_CLASSES, sqrt_ratios)), "length": np.log1p(lengths)}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    word_lengths = words.stops - words.starts
    repeats_previous = ~run_start_mask(words.hashes) & ~run_start_mask(
        offsets_to_row_indices(words.bounds)
    )
    starts, stops, phrase_offsets = words.shingles(_PHRASE_WORDS)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.bounds) / np.maximum(words.counts, 1)

    def distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(unique_per_row(values, offsets)[1]) / np.maximum(
            np.diff(offsets), 1
        )

    return {
        "word_length": np.log1p(mean_over_words(word_lengths)),
        "short_words": mean_over_words(word_lengths <= _SHORT_WORD_BYTES),
        "doubled_words": mean_over_words(repeats_previous),
        "distinct_words": distinct_ratio(words.hashes, words.bounds),
        "distinct_phrases": distinct_ratio(
            words.digests(starts, stops), phrase_offsets
        ),
    }
