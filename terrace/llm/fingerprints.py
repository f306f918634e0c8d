"""Document fingerprints: Merkle trees over paragraphs and sections, in native Spark expressions.

Equal root digests imply equal texts. When roots differ, only the changed subtrees need comparing.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at a
blank paragraph, or at one whose digest starts with a low hex digit (probability 1/8). Text without
blank lines is therefore still split into sections, and insertions don't shift later boundaries.
Each paragraph also stores sentence hashes, so an edited paragraph can still be a partial match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SECTION_BOUNDARY_THRESHOLD = "2"
_SENTENCE_BOUNDARY_PATTERN = " (?<=[.!?] )"
# Each sentence is packed into one integer: a hash in the high bits, its length in these low bits.
_LENGTH_MASK = 2**24 - 1


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the `root` digest and the `sections`, each with its `paragraphs`.

    Sections and paragraphs have a `digest` (hex SHA-256) and `n_chars`, their length in code
    points including one line feed per paragraph. Null text is treated as an empty string.
    """

    def encode_sentence(sentence: Column) -> Column:
        length = F.least(F.length(sentence) + 1, F.lit(_LENGTH_MASK))
        return F.xxhash64(sentence).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length)

    def build_leaf(paragraph: Column) -> Column:
        return F.struct(
            _digest("paragraph", paragraph).alias("digest"),
            (F.length(paragraph) + 1).cast("bigint").alias("n_chars"),
            F.transform(
                F.split(paragraph, _SENTENCE_BOUNDARY_PATTERN), encode_sentence
            ).alias("sentences"),
        )

    def build_root(sections: Column) -> Column:
        root = _digest("document", F.array_join(sections["digest"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return _let(_let(leaves, _split_into_sections), build_root)


def tree_similarity(tree: Column, other: Column) -> Column:
    """Compute the length-weighted Jaccard similarity (0 to 1) of two trees' distinct sentences."""

    def get_sentences(root_node: Column) -> Column:
        return F.flatten(F.flatten(root_node["sections"]["paragraphs"])["sentences"])

    def sum_lengths(encoded_sentences: Column) -> Column:
        return _array_sum(
            F.transform(encoded_sentences, lambda x: x.bitwiseAND(_LENGTH_MASK))
        )

    intersection = F.array_intersect(get_sentences(tree), get_sentences(other))
    union = F.array_union(get_sentences(tree), get_sentences(other))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        sum_lengths(intersection) / sum_lengths(union)
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (root digest) and `sections` for each row, without a shuffle.

    Null text is treated as empty. Null and duplicate ids are preserved; other columns are ignored.
    """
    trees = docs.select("doc_id", build_merkle_tree(F.col("text")).alias("tree"))
    return trees.select(
        "doc_id", F.col("tree.root").alias("fingerprint"), "tree.sections"
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `fingerprint` tables at paragraph level, without reading the original texts.

    Returns one row per paragraph found in only one version of a document: `doc_id`, `change`
    ('removed' or 'added'), and its zero-based `start` and `length` in code points in that version.
    Moved or duplicated paragraphs are not edits. If a document is missing from one table, all its
    paragraphs are reported. Input rows are deduplicated, and rows with a null id are dropped
    because a null join key never matches.
    """
    before, after = (df.where(F.col("doc_id").isNotNull()) for df in (before, after))
    removed = _find_unmatched_paragraphs(before, after).withColumn(
        "change", F.lit("removed")
    )
    added = _find_unmatched_paragraphs(after, before).withColumn(
        "change", F.lit("added")
    )
    return removed.unionByName(added).select("doc_id", "change", "start", "length")


def _find_unmatched_paragraphs(fingerprints: DataFrame, other: DataFrame) -> DataFrame:
    """Find paragraphs missing from `other` by anti-joining each tree level, from the roots down."""
    nodes = _select_root_nodes(fingerprints).dropDuplicates(["doc_id", "digest"])
    other_nodes = _select_root_nodes(other)
    for children_col in ("sections", "paragraphs"):
        unmatched = nodes.join(other_nodes, ["doc_id", "digest"], "left_anti")
        nodes = _explode_children_with_offsets(unmatched, children_col)
        other_nodes = other_nodes.select("doc_id", F.inline(children_col))
    paragraphs = nodes.join(other_nodes, ["doc_id", "digest"], "left_anti")
    return paragraphs.select("doc_id", "start", (F.col("n_chars") - 1).alias("length"))


def _select_root_nodes(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.select(
        "doc_id",
        "fingerprint",
        F.col("fingerprint").alias("digest"),
        F.lit(0).alias("start"),
        "sections",
    )


def _explode_children_with_offsets(nodes: DataFrame, children_col: str) -> DataFrame:
    parent_keys = ["doc_id", "fingerprint", "start"]
    exploded = nodes.select(
        *parent_keys, F.posexplode(children_col).alias("nth", "child")
    )
    cumulative_chars = F.sum("child.n_chars").over(
        Window.partitionBy(*parent_keys).orderBy("nth")
    )
    start = F.col("start") + cumulative_chars - F.col("child.n_chars")
    return exploded.select("doc_id", "fingerprint", start.alias("start"), "child.*")


def _split_into_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = F.element_at(leaves, position)
        is_blank = leaf["n_chars"] == 1
        return (
            is_blank
            | (leaf["digest"] < _SECTION_BOUNDARY_THRESHOLD)
            | (position == F.size(leaves))
        )

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _digest("section", F.array_join(paragraphs["digest"], "")).alias("digest"),
            _array_sum(paragraphs["n_chars"]).alias("n_chars"),
            paragraphs.alias("paragraphs"),
        )

    def split_at(ends: Column) -> Column:
        def slice_paragraphs(end: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.slice(leaves, previous_end + 1, end - previous_end)

        return F.transform(F.transform(ends, slice_paragraphs), build_section)

    return _let(
        F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end), split_at
    )


def _digest(level: str, content: Column) -> Column:
    # Domain separation: the prefix stops a paragraph made of digests from colliding with a section.
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return F.transform(F.array(value), body)[0]
