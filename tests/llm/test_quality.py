import random

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm.gram import compute_gram_matrix
from terrace.llm.quality import (
    STATISTICS,
    FourierFeatures,
    isotonic_means,
    score_quality,
    compute_text_statistics,
)
from tests.llm.prose import generate_prose, with_extra_columns, generate_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text that is pipe-delimited, all caps or repetitive."""
    words = generate_words(rng, rng.randint(30, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:4] * 30))]
    )


def test_classifies_held_out_documents_despite_label_noise(documents, frame):
    rng = random.Random(2)
    true_labels = [int(rng.random() < 0.7) for _ in range(900)]
    texts = [
        (
            generate_prose(rng, rng.randint(30, 300))
            if label
            else generate_low_quality_text(rng)
        )
        for label in true_labels
    ]
    noisy_labels = [
        (doc_id, label ^ (rng.random() < 0.1))
        for doc_id, label in enumerate(true_labels[:700])
    ]
    scores = dict(
        score_quality(
            documents(*enumerate(texts)), frame(LABELS_SCHEMA, *noisy_labels)
        ).collect()
    )
    held_out_ids = range(700, 900)
    assert (
        np.mean(
            [(scores[doc_id] > 0.5) == true_labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
    high_quality_scores = [
        scores[doc_id] for doc_id in held_out_ids if true_labels[doc_id]
    ]
    assert np.mean(high_quality_scores) == pytest.approx(0.9, abs=0.04)


def test_scores_all_edge_case_rows(documents, frame):
    rng = random.Random(3)
    good_text = generate_prose(rng, 80)
    bad_text = generate_low_quality_text(rng)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, bad_text),
        (3, None),
        (4, ""),
        (5, good_text * 3000),
    ]
    labels_df = frame(
        LABELS_SCHEMA, (1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1)
    )
    docs_df = with_extra_columns(documents(*rows), "score", "quality", "target")
    scored_rows = score_quality(
        docs_df, with_extra_columns(labels_df, "text")
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == pytest.approx(scores[None]) and scores[3] == pytest.approx(
        scores[4]
    )


def test_empty_tables(documents, frame):
    assert score_quality(documents(), frame(LABELS_SCHEMA)).isEmpty()
    assert score_quality(documents((1, "a")), frame(LABELS_SCHEMA)).collect() == [
        (1, 0.5)
    ]


def test_statistics_count_characters_and_words(documents):
    stats_df = compute_text_statistics(
        documents((1, "Éa Éa 7$\nlong."), (2, None))
    ).orderBy("doc_id")
    text_stats, null_stats = stats_df.collect()
    assert text_stats.capitals**2 == pytest.approx(
        2 / 14
    ) and text_stats.symbols**2 == pytest.approx(1 / 14)
    assert (
        text_stats.doubled_words,
        text_stats.distinct_words,
        text_stats.distinct_phrases,
    ) == (0.25, 0.75, 1)
    assert not any(null_stats[1:])


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    input_dim = len(STATISTICS)
    feature_map = FourierFeatures(
        np.zeros(input_dim),
        np.ones(input_dim),
        rng.normal(0, 1 / 4, (input_dim, 20_000)),
    )
    points = rng.normal(size=(6, input_dim))
    features = feature_map(pa.record_batch(dict(zip(STATISTICS, points.T))))[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 32), abs=0.02
    )


def test_gram_matrix_aggregates_across_partitions(spark):
    def build_polynomial_features(batch):
        return batch["id"].to_numpy()[:, None] ** np.arange(3.0)

    features = np.arange(50)[:, None] ** np.arange(3.0)
    assert (
        compute_gram_matrix(
            spark.range(50, numPartitions=4), build_polynomial_features, 3
        )
        == features.T @ features
    ).all()


def test_adjacent_violators_are_pooled_by_weight():
    assert isotonic_means([0, 3, 0, 1, 2], [2, 3, 1, 4, 2]).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]
