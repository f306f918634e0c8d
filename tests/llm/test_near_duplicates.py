import random
from collections import Counter
from fractions import Fraction

import pytest

from terrace.llm import token_groups
from terrace.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.prose import (
    split_words,
    generate_prose,
    with_extra_columns,
    generate_words,
)
from tests.support import collect_multiset


def reference_clusters(rows: list[tuple], width: int, threshold: str) -> Counter:
    def build_shingles(text: str | None) -> set[tuple]:
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    min_jaccard = Fraction(threshold)
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_jaccard * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        results[doc_id, len(shingle_sets[i]), component_id, len(adjacency[i])] += 1
    return results


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate a dense cluster, a chain of overlapping texts, texts sharing boilerplate, and short texts."""
    base, window, boilerplate = (generate_words(rng, 90) for _ in range(3))
    texts = []
    for _ in range(100):
        variant = base[: rng.randint(80, 90)]
        for _ in range(rng.randint(0, 2)):
            variant[rng.randrange(len(variant))] = generate_words(rng, 1, "north")[0]
        texts.append(variant)
    for _ in range(30):
        window = window[3:] + generate_words(rng, 3)
        texts.append(window)
    texts += [boilerplate + generate_words(rng, rng.randint(1, 40)) for _ in range(50)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(80)]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("width", "threshold", "group_tokens"), [(3, "0.9", 2**18), (5, "0.8", 2_000)]
)
def test_finds_all_near_duplicate_pairs(documents, width, threshold, group_tokens):
    rows = list(enumerate(generate_near_duplicates(random.Random(width))))
    clusters_df = cluster_near_duplicates(
        documents(*rows), width, float(threshold), True, group_tokens
    )
    assert collect_multiset(clusters_df) == reference_clusters(rows, width, threshold)


def test_clusters_are_unchanged_without_link_counting(documents):
    rows = list(enumerate(generate_near_duplicates(random.Random(9))))
    clusters_df = cluster_near_duplicates(
        documents(*rows), 3, 0.9, count_links=False, group_tokens=700
    )
    assert set(collect_multiset(clusters_df)) == {
        row[:3] for row in reference_clusters(rows, 3, "0.9")
    }


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of group pairs compared in each pass of the join."""
    pair_counts = []
    original_open_groups = token_groups._open_groups

    def spy_open_groups(groups, candidate_pairs, threshold):
        pair_counts.append(candidate_pairs.count())
        return original_open_groups(groups, candidate_pairs, threshold)

    monkeypatch.setattr(token_groups, "_open_groups", spy_open_groups)
    return pair_counts


def test_dense_cluster_skips_most_group_comparisons(documents, meetings):
    base_text = generate_prose(random.Random(2), 72)
    docs_df = documents(*((doc_id, f"{base_text} {doc_id}") for doc_id in range(3_000)))
    assert drop_near_duplicates(docs_df, group_tokens=6_000).select(
        "doc_id"
    ).collect() == [(0,)]
    assert 100 < sum(meetings) < 200


def generate_templated_pages(unique_word_counts: list[int]) -> list[tuple]:
    """Generate pages with 80 shared five-word shingles and the given numbers of unique ones.

    Two pages are near duplicates if they have at most 20 unique shingles between them.
    """
    template = [f"menu{i}" for i in range(84)]
    return [
        (page_id, " ".join(template + [f"{page_id}x{i}" for i in range(unique_count)]))
        for page_id, unique_count in enumerate(unique_word_counts)
    ]


def test_pages_sharing_only_a_template_are_not_compared(documents, meetings):
    docs_df = documents(
        *generate_templated_pages([11 + page_id % 10 for page_id in range(1_000)])
    )
    assert drop_near_duplicates(docs_df, group_tokens=6_000).count() == 1_000
    assert meetings == [0]


def test_mostly_template_page_matches_all_longer_near_duplicates(documents):
    rows = generate_templated_pages(
        [0, 3, 9, 10, 10, *(11 + page_id % 12 for page_id in range(60))]
    )
    clusters_df = cluster_near_duplicates(documents(*rows), group_tokens=400)
    assert collect_multiset(clusters_df) == reference_clusters(rows, 5, "0.8")


LONG_TEXT = generate_prose(random.Random(1), 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (3, " \n"),
    (4, "Hello  World"),
    (4, "Hello  World"),
    (None, "hello\tworld"),
    (4, "É"),
    (5, "é"),
    (None, "nameless"),
    (None, "nameless"),
    (7, "a b c d e f g h i"),
    (6, "a b c d e f g h"),
    (9, LONG_TEXT),
    (8, f"preface {LONG_TEXT}"),
    (10, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def test_handles_edge_case_rows_and_similarity_at_threshold(documents):
    docs_df = with_extra_columns(documents(*EDGE_CASE_ROWS), "digest", "component_id")
    actual = collect_multiset(cluster_near_duplicates(docs_df))
    assert (
        actual == reference_clusters(EDGE_CASE_ROWS, 5, "0.8")
        and (7, 5, 6, 1) in actual
    )


def test_keeps_one_row_per_cluster(documents):
    docs_df = with_extra_columns(documents(*EDGE_CASE_ROWS), "digest", "rank")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 4, 7, 8, 9, 12, 14, 15)]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(documents):
    assert cluster_near_duplicates(documents()).isEmpty()
