"""Byte-pair encoding (BPE) and decoding, using segment trees over the ranks of adjacent pairs.

Each leaf stores the rank and position of the pair that starts there, and each internal node stores
the minimum of its children, so the root is the leftmost lowest-ranked pair. A merge updates three
leaves, each in one step per level. The trees of all new words in a block are processed together.

The vocabulary and merges come from a ``tokenizers`` JSON file. That library's normaliser and
pre-tokenizer are reused so that Unicode character classes match; its BPE model is not used. No
shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import sizes_to_offsets, concat_ranges
from listinglake.llm.corpus import rebatch_by_size, select_id_and_text
from listinglake.llm.tokenizing import (
    ChunkEncoder,
    load_tokenizer,
    make_pre_tokenizer,
    broadcast_definition,
)
from listinglake.tasks import Batches, Columns, map_batches

_DECODE_BATCH_ROWS = 512
# Break-even point: one vectorised forest step costs about as much as this many single-tree steps.
_LEAST_FOREST = 24
_NO_SYMBOL = -1
_NO_MERGE = np.iinfo(np.int64).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its text, adding no special tokens.

    If ``decoded`` is true, add a ``decoded`` column with the round-tripped text. A special token
    that appears in the text is encoded as its id. Null or empty text produces no ids. Rows are
    encoded independently, regardless of ``doc_id``. A word of n bytes takes O(n log n) time.
    """
    schema = "doc_id long, ids array<int>" + ", decoded string" * decoded
    definition = _broadcast_validated_definition(docs, tokenizer_path)
    return map_batches(select_id_and_text(docs), _encode, schema, definition, decoded)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, keeping special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. Without a decoder, tokens
    are joined with spaces; a byte-level decoder restores the bytes, using U+FFFD for invalid UTF-8.
    """
    rows = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids"),
    )
    definition = _broadcast_validated_definition(encoded, tokenizer_path)
    return map_batches(rows, _decode, "doc_id long, text string", definition)


class Merges:
    """BPE merge rules in rank order, as (left, right, merged) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        left, right, self._made = np.array(merges, np.int64).reshape(-1, 3).T
        self._ranks = pd.Index(_pair_keys(left, right))
        self._rank_of = {pair: rank for rank, pair in enumerate(self._ranks)}

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply merges within pieces of the given sizes; a merged pair's right slot becomes -1."""
        symbols = symbols.astype(np.int64)
        starts = sizes_to_offsets(sizes)[:-1]
        # Pad each piece to a power-of-two leaf count, leaving at least the last leaf empty.
        heights = np.frexp(sizes)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            pieces = np.flatnonzero(heights == height)
            positions = concat_ranges(starts[pieces], sizes[pieces])
            leaves = concat_ranges(np.arange(len(pieces)) << height, sizes[pieces])
            forest = np.full(len(pieces) << height, _NO_SYMBOL)
            forest[leaves] = symbols[positions]
            if len(pieces) >= _LEAST_FOREST:
                self._merge_forest(forest, height)
            else:
                forest = np.concatenate(
                    [*map(self._merge_tree, np.split(forest, len(pieces)))]
                )
            symbols[positions] = forest[leaves]
        return symbols

    def _merge_tree(self, piece: np.ndarray) -> array:
        size, symbols = len(piece), array("q", piece)
        prev_pos, next_pos = (
            array("q", np.roll(np.arange(size), step)) for step in (1, -1)
        )
        tree = array("q", [_NO_MERGE]) * (2 * size)

        def update(pos: int) -> None:
            rank = self._rank_of.get(_pair_keys(symbols[pos], symbols[next_pos[pos]]))
            node = size + pos
            minimum = _NO_MERGE if rank is None else (rank << 32) | pos
            while node and tree[node] != minimum:
                tree[node] = minimum
                node, minimum = node >> 1, min(minimum, tree[node ^ 1])

        for pos in range(size):
            update(pos)
        while tree[1] != _NO_MERGE:
            rank, left = tree[1] >> 32, tree[1] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right] = self._made[rank], _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, prev_pos[left], left):
                update(pos)
        return symbols

    def _merge_forest(self, symbols: np.ndarray, height: int) -> None:
        """Vectorised, in-place version of ``_merge_tree`` for many trees of the same height."""
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._ranks.get_indexer(
                _pair_keys(symbols[pos], symbols[next_pos[pos]])
            )
            return np.where(ranks < 0, _NO_MERGE, (ranks << 32) | pos)

        levels = [compute_leaves(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        roots = levels[-1]
        active_trees = np.arange(len(levels[-1]))
        while (active_trees := active_trees[roots[active_trees] != _NO_MERGE]).size:
            rank = roots[active_trees] >> 32
            left = roots[active_trees] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right] = self._made[rank], _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left, right])
            levels[0][changed] = compute_leaves(changed)
            for lower, upper in pairwise(levels):
                minimum = np.minimum(lower[changed], lower[changed ^ 1])
                changed >>= 1
                upper[changed] = minimum


class BpeCodec:
    """Worker-side encoder and decoder for one tokenizer definition."""

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        # A character's id is stored at index 2 * code point, followed by its end-of-word id.
        chars = [token for token in vocab if len(token) == 1]
        self._letter_ids = np.full(2 * max(map(ord, chars)) + 3, _NO_SYMBOL)
        for char in chars:
            ids = vocab[char], vocab.get(char + suffix, _NO_SYMBOL)
            self._letter_ids[2 * ord(char) :][:2] = ids
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split
        self._split = make_pre_tokenizer(tokenizer)
        self._encoder = ChunkEncoder(tokenizer, self._encode_chunks)

        self._byte_level = config["decoder"] is not None
        to_bytes = _token_bytes if self._byte_level else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.minimum(ids.view(np.uint32), len(self._tokens) - 1)
        )
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        tokens = pa.ListArray.from_arrays(offsets, tokens)
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, chunk_offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for part in self._split_at_added(chunk):
                if part in self._added:
                    added_ids[len(pieces)] = self._added[part]
                    pieces.append(part[0])
                else:
                    pieces += self._split(part)
            chunk_offsets.append(len(pieces))
        offsets = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        char_indices = 2 * np.frombuffer("".join(pieces).encode("utf-32-le"), "<i4")
        char_indices[offsets[1:] - 1] += 1
        symbols = self._letter_ids.take(char_indices, mode="clip")
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        symbols, offsets = _compact_symbols(symbols, offsets)
        symbols, offsets = _compact_symbols(
            self._merges.apply(symbols, np.diff(offsets)), offsets
        )
        return symbols, np.diff(offsets[chunk_offsets])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique key per pair of ids below 2**30; the prime makes the keys hash evenly."""
    return left * 2654435761 + right


def _compact_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    present = symbols != _NO_SYMBOL
    return symbols[present], sizes_to_offsets(present)[offsets]


@lru_cache(maxsize=1)
def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level characters to bytes: visible Latin-1 is unchanged, others start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _token_bytes(token: str) -> bytes:
    values = list(map(_unicode_to_bytes().get, token))
    return token.encode() if None in values else bytes(values)


def _broadcast_validated_definition(df: DataFrame, path: str) -> Broadcast:
    definition = broadcast_definition(df.sparkSession, path)
    config = json.loads(definition.value)
    if (
        config["model"].get("type", "BPE") != "BPE"
        or any(config["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            f"{path} is not a plain BPE tokenizer with a byte-level decoder or none"
        )
    return definition


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def _encode(batches: Batches, definition: Broadcast, decoded: bool) -> Columns:
    for batch in rebatch_by_size(batches):
        codec = _get_codec(definition.value)
        ids = codec.encode(batch["text"])
        yield (
            (batch["doc_id"], ids, codec.decode(ids))
            if decoded
            else (batch["doc_id"], ids)
        )


def _decode(batches: Batches, definition: Broadcast) -> Columns:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            rows = batch.slice(start, _DECODE_BATCH_ROWS)
            yield rows["doc_id"], _get_codec(definition.value).decode(rows["ids"])
