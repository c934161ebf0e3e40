"""Tokenize texts in bulk by encoding each distinct word once.

Common tokenizers never merge across word boundaries. Texts are split at those boundaries into
chunks, which repeat so often that only a few percent miss a worker's cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listinglake.llm.arrays import sizes_to_offsets
from listinglake.llm.words import is_whitespace, slice_bytes, text_bytes

MAX_DEFINITION_BYTES = 128 << 20
_CACHE_GENERATION_SIZE = 350_000
_MAX_CACHED_LENGTH = 32
_JOINED_LENGTH = 1000
_TEXTS_PER_CALL = 64
# Cover every character class on both sides of every separator type.
_PROBE_FRAGMENTS = [
    "a",
    "Z",
    "7",
    ".",
    "'s",
    "é",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "中",
]
_PROBE_SEPARATORS = ["", ",", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", "\r\n"]
_PROBE_TEXT = "".join(
    map("".join, product(_PROBE_FRAGMENTS, _PROBE_SEPARATORS, _PROBE_FRAGMENTS))
)

# Maps chunks to their concatenated token ids and the token count of each chunk.
EncodeChunks = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so the file only has to exist on the driver."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation, padding and, by default, multithreading disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that applies the tokenizer's normalizer and pre-tokenizer to a text."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    if tokenizer.pre_tokenizer is None:
        return lambda text: list(filter(None, [normalize(text)]))
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [piece for piece, _ in split(normalize(text))]


class ChunkEncoder:
    """Encoder that keeps the token ids of recent short chunks in a two-generation cache.

    If pre-tokens or added tokens can span a chunk boundary, each text is treated as one chunk.
    """

    def __init__(self, tokenizer: Tokenizer, encode_chunks: EncodeChunks) -> None:
        self._encode_chunks = encode_chunks
        self._at_words = _splits_at_words(tokenizer)
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating null as empty."""
        chunks, chunk_bounds = _split_chunks(texts, self._at_words)
        dict_array = chunks.dictionary_encode()
        unique_chunks = dict_array.dictionary.cast(pa.large_string()).to_numpy(False)
        encoded, misses = _look_up_cached(self._young, unique_chunks)
        encoded[misses] = self._recall_or_encode(unique_chunks[misses])
        data, bounds = text_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.int32), bounds[chunk_bounds] // 4

    def _recall_or_encode(self, chunks: np.ndarray) -> np.ndarray:
        encoded, misses = _look_up_cached(self._old, chunks)
        ids, sizes = self._encode_chunks(chunks[misses].tolist())
        encoded[misses] = slice_bytes(
            ids.astype(np.int32), 4 * sizes_to_offsets(sizes)
        ).to_numpy(False)
        pairs = zip(chunks, encoded, strict=True)
        self._young.update(pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_LENGTH)
        if len(self._young) >= _CACHE_GENERATION_SIZE:
            self._old, self._young = self._young, {}
        return encoded


class LibraryChunkEncoder:
    """Chunk encoder backed by ``tokenizers``, whose cost is dominated by per-text overhead.

    Byte-level tokens have one character per byte. For such tokenizers, chunks that start a word
    are concatenated before encoding, and the ids are split back into chunks by byte length.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._lengths[token_id] = len(token.content.encode())
        self._keeps_bytes = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and self._lengths[self._encode([_PROBE_TEXT])[0]].sum()
            == len(_PROBE_TEXT.encode())
            and _splits_at_words(tokenizer)
        )

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self._keeps_bytes:
            return self._encode(chunks)
        texts = [""]
        for chunk in chunks:
            if (
                chunk[0] == " "
                and chunk[1:2].strip()
                and len(texts[-1]) < _JOINED_LENGTH
            ):
                texts[-1] += chunk
            else:
                texts.append(chunk)
        ids, _ = self._encode(texts)
        _, byte_bounds = text_bytes(pa.array(chunks, pa.large_string()))
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._lengths[ids]), byte_bounds)
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        sizes = np.fromiter(map(len, ids_per_text), np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), np.int32), sizes


def _look_up_cached(
    cache: dict[str, bytes], chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cached = np.fromiter(map(cache.get, chunks), object, len(chunks))
    return cached, np.flatnonzero(np.equal(cached, None))


def _split_chunks(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts only next to ASCII characters, where raw bytes identify a word boundary.

    Splits occur before whitespace that follows a visible character, before a space that precedes
    one, and between a letter and a period or comma.
    """
    data, text_bounds = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words and len(data):
        is_visible = data - 33 < 94
        is_letter = (data | 32) - ord("a") < 26
        is_punct = (data == ord(".")) | (data == ord(","))
        is_boundary[1:-1] = (is_visible[:-1] & is_whitespace(data[1:])) | (
            is_letter[:-1] & is_punct[1:]
        )
        is_boundary[:-2] |= is_visible[1:] & (data[:-1] == 32)
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return slice_bytes(data, bounds), np.searchsorted(bounds, text_bounds)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.lstrip or token.rstrip or re.search(r"[\s.,]", token.content):
            return False
    split = make_pre_tokenizer(tokenizer)
    chunks = _split_chunks(pa.array([_PROBE_TEXT]), True)[0].to_pylist()
    return split(_PROBE_TEXT) == [
        piece for chunk in chunks for piece in split(chunk.decode())
    ]
