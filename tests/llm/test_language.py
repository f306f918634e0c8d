import random
from collections import Counter

import numpy as np
import pytest

from terrace.llm.kneser_ney import CODE_POINTS, KneserNey
from terrace.llm.language import fit_languages, identify_languages
from terrace.session import create_local_df
from tests.llm.prose import SYLLABLES, generate_prose, with_extra_columns
from tests.support import collect_multiset

LABELLED_SCHEMA = "text string, lang string"


def generate_samples(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    labels = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (generate_prose(rng, rng.randint(5, 120), language), language)
        for language in labels
    ]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        *generate_samples(1, 1200),
        (None, "north"),
        ("", "silent"),
        ("unlabelled words", None),
    ]
    return fit_languages(
        create_local_df(spark, rows, LABELLED_SCHEMA), false_rejections=0.05
    )


def test_identifies_held_out_texts_with_calibrated_rejection_rate(frame, languages):
    rows = identify_languages(
        frame(LABELLED_SCHEMA, *generate_samples(2, 600)), languages
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)
    assert 0.005 < np.mean([row.rejected for row in rows]) < 0.08


def test_handles_edge_cases_and_unknown_languages(documents, languages):
    rng = random.Random(3)
    mixed_language_text = f"{generate_prose(rng, 2_000, 'north')} {generate_prose(rng, 40_000, 'south') * 12}"
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3!")]
    rows += [(3, "καλημέρα κόσμε"), (4, mixed_language_text)]
    docs_df = with_extra_columns(documents(*rows), "fit", "score", "lang")
    predictions = identify_languages(docs_df, languages).orderBy("doc_id").collect()
    *non_alphabetic_rows, unknown_language_row, mixed_language_row = predictions
    actual = [(row.lang_pred, row.score, row.rejected) for row in non_alphabetic_rows]
    assert actual == [("und", 0, True)] * 4
    assert unknown_language_row.rejected and unknown_language_row.lang_pred in SYLLABLES
    assert (mixed_language_row.lang_pred, mixed_language_row.fit) == (
        "south",
        "clutter",
    )


def test_prediction_is_independent_of_adjacent_rows(documents, languages):
    rows = [(1, "lami"), (2, "шало"), (1, "lami"), (3, "..."), (1, "  LAMI!")]
    result_df = identify_languages(documents(*rows).coalesce(1), languages).where(
        "doc_id = 1"
    )
    assert list(
        collect_multiset(result_df.select("lang_pred", "bits_per_char")).values()
    ) == [3]


def test_empty_training_set_rejects_only_non_alphabetic_texts(
    frame, documents, languages
):
    result_df = identify_languages(
        documents((1, "lami"), (2, "7")), fit_languages(frame(LABELLED_SCHEMA))
    )
    assert collect_multiset(result_df.select("lang_pred", "rejected")) == {
        ("und", False): 1,
        ("und", True): 1,
    }
    assert identify_languages(documents(), languages).isEmpty()


def test_head_respects_max_ngrams_and_ties_resolve_alphabetically(frame, documents):
    rows = [(text, lang) for text, _ in generate_samples(4, 100) for lang in ("b", "a")]
    capped_model = fit_languages(frame(LABELLED_SCHEMA, *rows), max_ngrams=200)
    assert all(50 < len(bits) <= 100 for bits in capped_model.models.head.values.T)
    prediction = identify_languages(documents((1, "lami")), capped_model).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


@pytest.mark.parametrize("max_ngrams", [1, 300])
def test_distributed_model_matches_in_memory_model(frame, documents, max_ngrams):
    labelled_df = frame(
        LABELLED_SCHEMA, *generate_samples(5, 150), ("q𐐨x", "north"), ("ωψ", "rare")
    )
    texts = [text for text, _ in generate_samples(6, 30)] + [
        "q𐐨x",
        "q𐐨x",
        "ωψ",
        "κόσμε",
        "7",
        "",
        None,
    ]
    docs_df = with_extra_columns(documents(*enumerate(texts)), "digest", "fit")
    in_memory = fit_languages(labelled_df)
    distributed = fit_languages(labelled_df, max_ngrams=max_ngrams)
    assert distributed.usual_bits == pytest.approx(in_memory.usual_bits, rel=1e-12)
    assert distributed.strangeness_limit == pytest.approx(
        in_memory.strangeness_limit, rel=1e-12
    )
    expected, actual = (
        sorted(identify_languages(docs_df, model).collect())
        for model in (in_memory, distributed)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        approx_values = (
            pytest.approx(x, rel=1e-12) if isinstance(x, float) else x
            for x in expected_row
        )
        assert tuple(actual_row) == tuple(approx_values)


def fit_trigram_model(text: str) -> KneserNey:
    counts = Counter(zip(*(map(ord, text[offset:]) for offset in range(3))))
    return KneserNey.fit(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )


@pytest.mark.parametrize("context", ["ab", "zb", "zz"])
def test_conditional_probabilities_sum_to_one(context):
    trigrams = np.empty((CODE_POINTS, 3), np.uint32)
    trigrams[:, :2], trigrams[:, 2] = [ord(character) for character in context], range(
        CODE_POINTS
    )
    bits = fit_trigram_model("abracadabra abba cabbage").bits(trigrams)
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-5)


def test_unseen_context_backs_off_to_continuation_counts():
    model = fit_trigram_model(" qu" * 50 + " ax bx cx dx")
    high_frequency_bits, many_contexts_bits = model.bits(
        np.array([[1, 1, ord("u")], [1, 1, ord("x")]], np.uint32)
    )
    assert many_contexts_bits < high_frequency_bits
