import math
import random
import re
from collections import Counter

import pytest

from terrace.llm.repeats import remove_duplicate_passages
from tests.llm.prose import split_words, generate_prose, with_extra_columns


def reference_remove_repeats(rows: list[tuple], min_words: int) -> Counter:
    def build_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(split_words(text)[offset:] for offset in range(min_words))))

    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, text in sorted(ranked_rows, key=lambda row: -row[0]):
        min_rank_by_ngram.update(dict.fromkeys(build_ngrams(text), rank))
    results = Counter()
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(build_ngrams(text))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        leading_whitespace, *words = re.split(
            r"(?<![^ \t-\r])(?=[^ \t-\r])", text or ""
        )
        cleaned_text = leading_whitespace + "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, text and cleaned_text, len(removed_indices)] += 1
    return results


def assert_matches_reference(
    documents, rows: list[tuple], min_words: int, **options
) -> Counter:
    docs_df = documents(*rows)
    docs_df = with_extra_columns(
        docs_df.withColumn("original", docs_df.text), "rank", "spans", "removed"
    )
    result_rows = remove_duplicate_passages(docs_df, min_words, **options).collect()
    for row in result_rows:
        text = row.original
        for start, length in reversed(row.removed):
            text = text[:start] + text[start + length :]
        assert (text, row.rank) == (row.text, "clutter")
    actual = Counter((row.doc_id, row.text, row.removed_words) for row in result_rows)
    assert actual == reference_remove_repeats(rows, min_words)
    return actual


@pytest.mark.parametrize("largest_run", [3, 1_000_000])
def test_overlapping_duplicates_match_brute_force(
    documents, setting, many_partitions, largest_run
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(largest_run)
    rows = [
        (
            doc_id,
            " ".join(rng.choices(["a", "b", "é"], [5, 3, 1], k=rng.randint(0, 70))),
        )
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    results = assert_matches_reference(documents, rows, 12, largest_run=largest_run)
    assert 30 < sum(removed_words > 0 for _, _, removed_words in results) < 140


def test_removes_duplicates_of_at_least_fifty_words_at_any_offset(documents):
    rng = random.Random(7)
    passage = generate_prose(rng, 50)
    short_passage = generate_prose(rng, 49)
    long_text = generate_prose(rng, 30_000)
    rows = [
        *(
            (doc_id, f"x{doc_id} {passage}\ty{doc_id} {short_passage} z{doc_id}")
            for doc_id in range(9)
        ),
        (10, f"{long_text}\n{passage.replace(' ', '  ')}"),
        (11, f" {long_text}"),
        (12, "again " * 200),
        (12, "again " * 200),
        (12, f"{passage} twin"),
        (None, passage),
        (13, None),
        (14, ""),
    ]
    removed_counts = {
        doc_id: count
        for doc_id, _, count in assert_matches_reference(documents, rows, 50)
        if count
    }
    assert removed_counts == {
        **dict.fromkeys([*range(1, 9), 10, 12, None], 50),
        11: 30_000,
    }


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_passages(documents()).isEmpty()
