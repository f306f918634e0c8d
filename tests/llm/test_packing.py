import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from terrace.llm.packing import assemble_sequences, pack
from terrace.llm.patterns import (
    pack_best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_layouts,
)
from terrace.llm.tokens import tokenize, resolve_tokenizer_path
from tests.llm.prose import generate_prose, with_extra_columns

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_chunks(rows: list[tuple], tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            chunks[
                doc_id, chunk_index, start, stop - start, tuple(token_ids[start:stop])
            ] += 1
    return chunks


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(documents, monkeypatch, name):
    monkeypatch.setattr("terrace.llm.tokens._CHUNK_BYTES", 5_000)
    monkeypatch.setattr("terrace.llm.tokens._REMEMBERED_BYTES", 20_000)
    rng = random.Random(4)
    fragments = [
        *"    \n\t\xa0 　\x85\x1cs'7é.,😀<",
        "the",
        "'ll",
        "\r\n",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    rows = [
        *enumerate(texts),
        (None, None),
        (1, texts[1]),
        (-1, generate_prose(rng, 20_000)),
    ]
    docs_df = with_extra_columns(documents(*rows), "ids", "length")
    chunk_rows = tokenize(docs_df, resolve_tokenizer_path(name), capacity=16).collect()
    actual = Counter(
        (*row[:4], tuple(np.frombuffer(row.ids, "<u4"))) for row in chunk_rows
    )
    assert actual == reference_chunks(rows, name, 16)


def test_raises_when_token_ids_overflow_id_bytes(documents):
    with pytest.raises(ValueError, match="don't fit"):
        tokenize(documents(), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), id_bytes=1)


def test_packs_each_chunk_once_without_gaps(documents, many_partitions):
    rng = random.Random(6)
    rows = [(doc_id, generate_prose(rng, rng.randint(1, 60))) for doc_id in range(600)]
    rows += [(None, None)] * 20 + [(7, "the same row")] * 300
    chunks_df = tokenize(
        documents(*rows),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        capacity=64,
        id_bytes=2,
    )
    packed_df = pack(with_extra_columns(chunks_df, "number", "offset"), capacity=64)
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += np.frombuffer(row.ids, "<u2").tolist()
    sequence_lengths = list(map(len, sequences.values()))
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) > 0.99 * 64 * len(
        sequence_lengths
    )

    actual = Counter()
    for row in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(row.ids, "<u2")
        assert token_ids.tolist() == sequences[row.sequence_id] and row.n_tokens == len(
            token_ids
        )
        actual.update(
            zip(row.doc_ids, map(tuple, np.split(token_ids, np.cumsum(row.lengths))))
        )
    expected = reference_chunks(rows, BYTE_LEVEL_TOKENIZER, 64).elements()
    assert actual == Counter((doc_id, token_ids) for doc_id, *_, token_ids in expected)


def test_handles_empty_input_and_rejects_invalid_lengths(documents, frame):
    assert assemble_sequences(
        pack(tokenize(documents(), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)))
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            frame(
                "doc_id bigint, piece int, length int",
                (1, 0, None),
                (2, 0, 9),
                (3, 0, 8),
            ),
            8,
        )


def length_histogram(lengths: np.ndarray, capacity: int) -> np.ndarray:
    return np.bincount(lengths.astype(int) % capacity + 1, minlength=capacity + 1)


@pytest.mark.parametrize(
    ("pieces", "median"), [(0, 1), (1_000, 600), (300_000, 600), (50_000, 40)]
)
def test_plan_covers_histogram_with_near_optimal_sequence_count(pieces, median):
    lengths = np.random.default_rng(1).lognormal(math.log(median), 1, pieces)
    histogram = length_histogram(lengths, 2048)
    layouts = plan_layouts(histogram)
    packed_counts = np.zeros_like(histogram)
    for layout, repeats in layouts.items():
        assert sum(length * count for length, count in layout) <= 2048
        for length, count in layout:
            packed_counts[length] += count * repeats
    assert (packed_counts == histogram).all()
    assert layouts.total() <= 1.002 * histogram @ np.arange(2049) / 2048 + 2


def test_pattern_packing_outperforms_best_fit_decreasing():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = [6_000, 6_000, 6_000, 12_000]
    patterns = enumerate_patterns(histogram)
    assert (patterns.sum(axis=1) == 100).all() and (
        fit_repeats(patterns, histogram) >= 0
    ).all()
    assert (
        plan_layouts(histogram).total(),
        pack_best_fit_decreasing(histogram).total(),
    ) == (9_000, 11_000)


def test_pattern_packing_outperforms_best_fit_with_few_chunks_per_length():
    histogram = np.bincount(
        np.random.default_rng(0).integers(400, 900, 3_000), minlength=2049
    )
    lower_bound = histogram @ np.arange(2049) / 2048
    assert (
        plan_layouts(histogram).total()
        < 1.045 * lower_bound
        < pack_best_fit_decreasing(histogram).total()
    )
