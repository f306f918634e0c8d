"""Tests for the corpus queries and pipeline using the sample tables."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from terrace.llm import expected, queries
from terrace.llm.tokens import resolve_tokenizer_path
from terrace.scratch import materialize
from tests.llm.prose import generate_prose, with_extra_columns
from tests.support import assert_matches_sql, read_input_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXPECTED_SQL_BY_QUERY = {
    queries.url_verdicts: expected.URL_VERDICTS_SQL,
    queries.best_inner_products: expected.BEST_INNER_PRODUCTS_SQL,
    queries.near_duplicate_classes: expected.NEAR_DUPLICATE_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir).toArrow(), small_dir, EXPECTED_SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize(
    ("query", "answer", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.document_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_model_accuracy_on_held_out_documents(
    spark, small_dir, query, answer, table, truth
):
    labels = {row["doc_id"]: row[truth] for row in read_input_rows(small_dir, table)}
    rows = query(spark, small_dir).where("held_out").collect()
    assert (
        np.mean(
            [row[answer] == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.9
    )


def test_near_duplicate_query_includes_link_counts(spark, documents, tmp_path):
    text = generate_prose(random.Random(7), 200)
    docs_df = documents(
        (1, text), (2, text), (3, f"{text} lami"), (4, "lami"), (5, None)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "n_links"
    )
    assert dict(result_df.collect()) == {1: 2, 2: 2, 3: 2, 4: 0, 5: 0}


def run_stages_separately(spark, docs_df) -> list[list]:
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        input_df = with_extra_columns(docs_df, "rejected", "epoch", "length")
        docs_df = materialize(stage(spark, input_df, "unused"))
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, frame):
    rng = random.Random(8)
    clean_texts = {doc_id: generate_prose(rng, 150) for doc_id in range(80)} | {
        80: generate_prose(rng, 5_000)
    }
    unique_text = generate_prose(rng, 200)
    dirty_texts = {
        100: "καλημέρα κόσμε " * 40,
        101: None,
        102: "",
        103: clean_texts[0],
        104: f"{clean_texts[1]} lami",
        105: f"{clean_texts[2]} {unique_text}",
        106: f"{clean_texts[3]} {clean_texts[4]}",
    }
    sources = {doc_id: "web" for doc_id in clean_texts if doc_id % 10 != 4}
    rows = [
        (
            doc_id,
            text,
            "south" if doc_id in clean_texts else None,
            sources.get(doc_id),
            None,
        )
        for doc_id, text in [
            *clean_texts.items(),
            *dirty_texts.items(),
            (5, clean_texts[5]),
            (None, clean_texts[6]),
        ]
    ]
    language_filtered, deduplicated, trimmed, mixed, packed = run_stages_separately(
        spark, frame(DOCUMENTS_SCHEMA, *rows)
    )
    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        103,
        104,
        105,
        106,
        None,
    }
    assert {row.lang for row in language_filtered} == {"south"}
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 105, 106]
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | {105: unique_text}
    assert {row.n_chars for row in trimmed} == {None, len(unique_text)}
    sample_counts = Counter(row.doc_id for row in mixed)
    assert max(sample_counts.values()) > 1 and len(sample_counts) < len(trimmed)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    token_count = sum(len(tokenizer.encode(row.text).ids) + 1 for row in mixed)
    assert sum(len(row.ids) for row in packed) == 2 * token_count
    assert max(row.n_tokens for row in packed) <= 2048


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [3, 3, None, 4]),
        (corpus_pipeline.keep_one_of_near_copies, [None, 1, 2, 3, 4]),
        (corpus_pipeline.cut_repeated_passages, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.even_out_sources, [None, 1, 2, 3, 3, None, 4]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3, None, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, frame, stage, kept):
    rng = random.Random(9)
    short_text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 50_000)
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, long_text),
    ]
    docs_df = frame(DOCUMENTS_SCHEMA, *((*row, None, None, None) for row in rows))
    result_df = stage(
        spark, with_extra_columns(docs_df, "digest", "spans", "ids", "score"), "unused"
    )
    if stage is corpus_pipeline.pack_sequences:
        doc_id_counts = Counter(
            doc_id for row in result_df.collect() for doc_id in row.doc_ids
        )
        assert doc_id_counts[4] > 50
        doc_id_counts[4] = 1
    else:
        assert result_df.dtypes == docs_df.dtypes
        doc_id_counts = Counter(row.doc_id for row in result_df.collect())
    assert doc_id_counts == Counter(kept)


def test_pipeline_returns_no_rows_for_empty_input(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
