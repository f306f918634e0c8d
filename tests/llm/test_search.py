import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from terrace.llm import search
from terrace.llm.queries import best_inner_products
from terrace.llm.search import top_k
from tests.llm.prose import with_extra_columns
from tests.support import collect_multiset

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


def generate_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(size=(count, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, 1, (count, 1))
    )
    return vectors.round().astype(np.int64)


def test_multi_block_search_matches_brute_force_with_ties(frame, monkeypatch):
    monkeypatch.setattr(search, "_BANDS", 4)
    matrix = generate_skewed_vectors(900)
    matrix[::3], matrix[7] = matrix[1] * 40, 0
    vectors = list(enumerate(matrix.tolist()))
    result_df = top_k(
        frame(INTEGER_VECTOR_SCHEMA, *vectors[::7]),
        frame(INTEGER_VECTOR_SCHEMA, *vectors),
        k=5,
        block_rows=100,
    )
    assert collect_multiset(result_df) == reference_top_k(vectors[::7], vectors, 5)


def test_handles_edge_case_and_invalid_vectors(frame):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1.5]),
        (2, [-1.5]),
        (3, []),
        (4, [0.5, 0.5, 8.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = frame(
        "vec_id bigint, embedding array<float>", *valid_rows, *invalid_rows
    )
    vectors_df = with_extra_columns(vectors_df, "norm", "score", "query_id")
    assert collect_multiset(
        top_k(vectors_df, vectors_df, block_rows=2)
    ) == reference_top_k(list(dict(valid_rows).items()), valid_rows, 10)


def test_integer_scores_are_exact_beyond_double_precision(frame):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    result_df = top_k(
        frame(INTEGER_VECTOR_SCHEMA, vectors[0]),
        frame(INTEGER_VECTOR_SCHEMA, *vectors, (4, [-(2**62), 0])),
        k=1,
    )
    assert result_df.collect() == [(1, 1, 3, 2**60 + 3)]


def test_raises_when_top_score_overflows_int64(frame):
    vectors_df = frame(INTEGER_VECTOR_SCHEMA, (3, [0, 2**63 - 1]), (4, [2**62, 0]))
    with pytest.raises(SparkRuntimeException, match="query 1 and vector 4 doesn't fit"):
        top_k(frame(INTEGER_VECTOR_SCHEMA, (1, [2**30, 1])), vectors_df, k=1).collect()


def test_large_norm_embeddings_work_as_queries_and_candidates(spark, frame, tmp_path):
    vectors = [
        (0, [1, 1, 1]),
        (100, [0, 0, 2**40]),
        (1, [2**100, -(2**100), 5]),
        (2, [3, 4, -1]),
    ]
    vectors += [(3, [2**62, 1, 0]), (4, [-(2**63), 0, 0]), (200, [0, 0, 0])]
    rows = [(vec_id, [(x + 0.5) / 1024 for x in vector]) for vec_id, vector in vectors]
    embeddings_df = frame("vec_id bigint, embedding array<float>", *rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    queries = [row for row in vectors if row[0] % 100 == 0]
    assert collect_multiset(
        best_inner_products(spark, str(tmp_path))
    ) == reference_top_k(queries, vectors, 10)


def test_empty_tables(frame):
    vectors_df = frame(INTEGER_VECTOR_SCHEMA, (1, [1]))
    empty_df = frame(INTEGER_VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df).isEmpty() and top_k(empty_df, vectors_df).isEmpty()
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = generate_skewed_vectors(5_000)
    scored_counts = []
    original_products = search._products
    monkeypatch.setattr(
        search,
        "_products",
        lambda *args: scored_counts.append(len(args[1])) or original_products(*args),
    )
    columns = {"embedding": matrix.tolist(), "norm": np.linalg.norm(matrix, axis=1)}
    ids = np.arange(len(matrix))
    queries = pa.table(
        {"query_id": ids, "variant": ids, "floor": ids - np.inf, **columns}
    )[:50]
    hits = search._BlockScan(np.eye(12), 3, 10).search(
        queries, pa.table({"vec_id": ids, **columns})
    )
    assert len(hits) == 500 and sum(scored_counts) < 0.05 * 50 * len(matrix)
