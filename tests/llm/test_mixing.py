import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrace.llm.mixing import choose_exponent, mix_sources
from tests.llm.prose import split_words, with_extra_columns
from tests.support import collect_multiset

SIZES = {90_000: 1, 4_000: 2, 2_000: 1}
SCHEMA = "doc_id bigint, text string, source string"


def weights(exponent: float) -> list[float]:
    raw_weights = [size**exponent for size in Counter(SIZES).elements()]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_exponent_meets_entropy_target():
    source_weights = weights(
        choose_exponent(SIZES, 100_000, target_entropy=0.8, max_epochs=100)
    )
    assert -sum(
        weight * math.log(weight, 4) for weight in source_weights
    ) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_entropy_target():
    min_weight = min(
        weights(choose_exponent(SIZES, 100_000, target_entropy=1, max_epochs=3))
    )
    assert min_weight * 100_000 / 2_000 == pytest.approx(3)


def test_default_target_smooths_even_slight_imbalance():
    assert choose_exponent({100: 3, 110: 2}, 520, None, 4) == pytest.approx(
        0.5, abs=0.01
    )


def test_balanced_corpus_keeps_original_proportions():
    assert (
        choose_exponent({100: 3, 101: 2}, 502, target_entropy=0.98, max_epochs=4) == 1
    )


def test_raises_when_budget_exceeds_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, 500_000, target_entropy=0.9, max_epochs=4)


def test_sources_fill_weighted_quotas_and_are_evenly_interleaved(frame):
    sources = ["web"] * 1500 + ["books"] * 300 + [""] * 120 + [None] * 80
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = frame(SCHEMA, *rows)
    mixed_rows = mix_sources(docs_df, budget=8_000).collect()
    for source in set(sources):
        source_rows = [row for row in mixed_rows if row.source == source]
        quota = round(source_rows[0].weight * 8_000)
        assert (
            quota - 9 < sum(len(split_words(row.text)) for row in source_rows) <= quota
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        }
        assert (
            max(distinct_counts) - min(distinct_counts) <= 1
            and max(distinct_counts) <= 4
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert sum(row.position < 0.5 for row in source_rows) / len(
            source_rows
        ) == pytest.approx(0.5, abs=0.1)
    assert sum(
        {row.source: row.weight for row in mixed_rows}.values()
    ) == pytest.approx(1)
    assert collect_multiset(
        mix_sources(docs_df.repartition(5), budget=8_000)
    ) == Counter(map(tuple, mixed_rows))


def test_default_mix_handles_edge_case_rows(frame):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 200_000, "x"),
        (2, None, "silent"),
    ]
    docs_df = with_extra_columns(
        frame(SCHEMA, *rows), "tokens", "draw", "block", "weight"
    )
    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == [*docs_df.columns, "epoch", "position"]
    assert collect_multiset(mixed_df.select("doc_id", "block", "weight")) == {
        (1, "clutter", 1.0): 2,
        (None, "clutter", 1.0): 1,
    }


def test_input_without_tokens_returns_no_rows(frame):
    assert mix_sources(frame(SCHEMA)).isEmpty()
    assert mix_sources(frame(SCHEMA, (1, "a", "x")), tokens=F.lit(None)).isEmpty()
