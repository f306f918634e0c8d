import hashlib
import random

import pytest
from pyspark.sql import functions as F

from terrace.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.prose import generate_prose, with_extra_columns
from tests.support import collect_multiset


def reference_merkle_root(text: str | None) -> str:
    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "document", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def test_merkle_roots_match_only_for_identical_texts(documents):
    long_text = generate_prose(random.Random(1), 60_000)
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\n\nb",
        "b\n\na",
        "é😀",
        long_text,
        long_text,
        f"{long_text} ",
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "a")]
    result_df = fingerprint(
        with_extra_columns(documents(*rows), "tree", "fingerprint", "sections")
    )
    assert sorted(
        collect_multiset(result_df.select("doc_id", "fingerprint")).elements(), key=str
    ) == sorted(
        ((doc_id, reference_merkle_root(text)) for doc_id, text in rows), key=str
    )
    assert len({reference_merkle_root(text) for text in texts}) == len(texts) - 2


def test_similarity_is_weighted_fraction_of_shared_sentences(frame):
    pairs = [
        ("", None, 1),
        ("abc\nd", "abc\nxyzxy", 4 / 12),
        ("a", "b", 0),
        ("a\na\nb", "a", 0.5),
    ]
    pairs.append(("One. Two! Six", "Two!\nOne.", 10 / 14))
    pairs_df = frame("one string, other string, wanted double", *pairs)
    result_df = pairs_df.select(
        tree_similarity(
            build_merkle_tree(F.col("one")), build_merkle_tree(F.col("other"))
        ),
        "wanted",
    )
    assert all(
        actual == pytest.approx(expected) for actual, expected in result_df.collect()
    )


def test_locate_edits_returns_added_and_removed_paragraphs(documents):
    paragraphs = [f"parágrafo {i}" for i in range(200)]
    old_text = "\n".join(paragraphs)
    paragraphs[150] = "changed"
    new_text = "\n".join([*paragraphs[:20], "inserted", *paragraphs[20:]])
    before_df = documents(
        (1, old_text), (1, old_text), (2, old_text), (3, "gone"), (None, "nameless")
    )
    after_df = documents((1, new_text), (2, old_text))
    assert collect_multiset(
        locate_edits(fingerprint(before_df), fingerprint(after_df))
    ) == {
        (1, "added", new_text.index("inserted"), 8): 1,
        (1, "added", new_text.index("changed"), 7): 1,
        (1, "removed", old_text.index("parágrafo 150"), 13): 1,
        (3, "removed", 0, 4): 1,
    }


def test_empty_input_returns_no_edits(documents):
    assert locate_edits(fingerprint(documents()), fingerprint(documents())).isEmpty()
