"""Documents as token ids, cut into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from terrace.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    iter_chunks,
    offsets_to_row_indices,
    concat_ranges,
    get_byte_buffer,
)
from terrace.llm.documents import sanitized_text

_CHUNK_BYTES = 5 * 2**20
_REMEMBERED_BYTES = 8 * 2**20
_WORDS_PER_CALL = 256
# First bytes of the white space characters beyond ASCII, in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in `folder`, which defaults to the variable `TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """One row per piece: `doc_id`, `piece` (from 0), `start`, `length` and `ids`. No shuffle.

    A document is the ids of its whole text, by a `tokenizers` file and without added special
    tokens, then `end_id`. One longer than `capacity` is cut into full pieces after a first one
    with the remainder. `start` counts the document's ids before a piece. `ids` holds little-endian
    unsigned numbers of `id_bytes` bytes each.

    A null or empty text is `end_id` alone. Every row is tokenized, also with a null or repeated id;
    other columns are ignored. The file is read here, so executors need no copy of it.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if max(end_id + 1, Tokenizer.from_str(definition).get_vocab_size()) > 256**id_bytes:
        raise ValueError(f"the ids of {tokenizer_path} don't fit in {id_bytes} bytes")
    # A worker keeps a broadcast value between tasks, and with it the words that it has learned.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = _build_encoder(
                kept["definition"], np.dtype(f"<u{id_bytes}")
            )
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, bounds = kept["encoder"].encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            counts = (sizes - 1) // capacity + 1
            row = offsets_to_row_indices(sizes_to_offsets(counts))
            piece = concat_ranges(0, counts)
            stop = sizes[row] - (counts[row] - 1 - piece) * capacity
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": to_binary_array(ids, sizes_to_offsets(length)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(cut, columns)


class _TextEncoder:
    """Any tokenizer, applied to whole texts."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the texts' bounds."""
        encode = self._tokenizer.encode_batch_fast
        lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        bounds = sizes_to_offsets([len(ids) for ids in lists])
        return (
            np.fromiter(chain.from_iterable(lists), self._id_type, bounds[-1]),
            bounds,
        )


class _WordEncoder:
    """A byte-level tokenizer that is asked about each distinct word just once.

    Such a tokenizer joins nothing across the space before a word, nor a word with the stop or comma
    after it. So a text's ids are those of its words, one after the other. And its tokens spell out
    their bytes, so many new words can be encoded in one call and told apart afterwards.
    """

    def __init__(self, plain: _TextEncoder, settings: dict):
        self._plain = plain
        added = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        spellings = {
            index: token for token, index in settings["model"]["vocab"].items()
        } | added
        self._token_bytes = np.zeros(max(spellings) + 1, np.int64)
        self._token_bytes[list(spellings)] = list(map(len, spellings.values()))
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added.values())]
        ] = False
        self._words = pa.array([], pa.binary())
        self._ids, self._bounds = plain.encode(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the texts' bounds."""
        remembered = self._words, self._ids, self._bounds
        content, text_bounds = get_byte_buffer(texts)
        is_cut = self._safe_cuts(content)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        encoded = pc.dictionary_encode(to_binary_array(content, cuts))
        word = self._look_up(encoded.dictionary).take(encoded.indices.to_numpy())
        sizes = self._bounds[word + 1] - self._bounds[word]
        ids = self._ids.take(concat_ranges(self._bounds[word], sizes))
        if self._words.nbytes > _REMEMBERED_BYTES:
            # The frequent words were among the first to come, so it is the latest that go.
            self._words, self._ids, self._bounds = remembered
        return ids, sizes_to_offsets(sizes)[np.searchsorted(cuts, text_bounds)]

    def _safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """For each place between bytes, both ends included, whether no token can span it."""
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[:-2] = (content[:-1] == 0x20) & self._opens_word.take(content[1:])
        stops = np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(",")))
        lowered = content[stops] | 0x20
        is_cut[stops + 1] = (lowered >= ord("a")) & (lowered <= ord("z"))
        return is_cut

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among the remembered ones, after learning the new ones."""
        # Asked this way round, the hash table is built on the smaller side.
        found = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        is_new = places < 0
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(words.filter(is_new))
        return places

    def _learn(self, words: pa.Array) -> None:
        content, bounds = get_byte_buffer(words)
        # Words share a call only where they meet at a safe cut again; a lone space never does.
        is_lone_space = (np.diff(bounds) == 1) & (content[bounds[:-1]] == 0x20)
        shares_call = self._safe_cuts(content)[bounds[:-1]] & ~is_lone_space
        shares_call[::_WORDS_PER_CALL] = False
        calls = to_binary_array(
            content, np.append(bounds[:-1][~shares_call], bounds[-1])
        )
        ids, _ = self._plain.encode(calls.cast(pa.string()))
        ends = np.searchsorted(self._token_bytes[ids].cumsum(), bounds[1:], "right")
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids, self._words = np.append(self._ids, ids), pa.concat_arrays(
            [self._words, words]
        )


def _build_encoder(definition: str, id_type: np.dtype) -> _TextEncoder | _WordEncoder:
    # A task has one core; handing each call to a thread pool would only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    settings = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = _TextEncoder(tokenizer, id_type)
    return _WordEncoder(plain, settings) if _splits_at_spaces(settings) else plain


def _splits_at_spaces(settings: dict) -> bool:
    """Whether this is plain byte-level BPE, which reads each word alike wherever it stands."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, extras))
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or {*" .,"} & {*token["content"]}
            for token in settings["added_tokens"]
        )
    )
