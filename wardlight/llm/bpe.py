"""Byte-level BPE encoding and decoding that produces the same token ids as the `tokenizers` library.

Rows are independent, so no shuffle is needed. Each task splits a block of texts into chunks, encodes each
distinct chunk once, and gathers the ids for the whole block with vectorized operations. The codec is
broadcast, so each worker's bounded chunk cache is reused across its tasks.
"""

import json
from array import array
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wardlight.llm.arrays import to_list_array, flatten_lists
from wardlight.llm.blocks import Columns, add_columns, share
from wardlight.llm.inputs import tokenizer_file
from wardlight.llm.texts import (
    to_binary_array,
    flatten_bytes,
    is_between,
    is_whitespace,
    dictionary_encode,
)

# Pre-tokens: contractions, letters, numbers, other symbols and whitespace. Merges never cross their boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_SYMBOL = -1
_MEMO_ENTRIES, _MEMO_CHUNK_BYTES = 690_000, 48


class BytePairCodec:
    """Byte-level BPE encoder and decoder.

    `vocabulary` lists token bytes by id, `merges` lists pairs by rank, and `special_tokens` maps strings that
    are never split to their ids.
    """

    def __init__(
        self,
        vocabulary: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        token_to_id = {
            token: token_id
            for token_id, token in enumerate(vocabulary)
            if token_id not in special_tokens.values()
        }
        self.size = len(vocabulary)
        self._strings = pa.array([*vocabulary, b""], pa.large_binary())
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        # Merge ranks, indexed by left symbol and then right symbol. The extra last entry is for `_NO_SYMBOL`.
        self._ranks: list[dict[int, int]] = [{} for _ in range(self.size + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[token_to_id[left]][token_to_id[right]] = rank
        self._merged = [token_to_id[left + right] for left, right in merges]
        self._special = dict(special_tokens)
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._around_special = regex.compile(f"({special_pattern or '(?!)'})")
        self._memo: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text in it."""
        data, byte_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, byte_offsets)
        chunk_indices, chunks = dictionary_encode(to_binary_array(data, chunk_offsets))
        if len(self._memo) + len(chunks) > _MEMO_ENTRIES:
            # Frequent chunks are cached early, so keep the older half and evict the rest.
            self._memo = dict(islice(self._memo.items(), _MEMO_ENTRIES // 2))
        get_cached = self._memo.get
        packed = pa.array(
            [
                get_cached(chunk) or self._pack(chunk)
                for chunk in chunks.to_numpy(False)
            ],
            pa.large_binary(),
        )
        id_bytes, packed_offsets = flatten_bytes(packed.take(chunk_indices))
        return (
            id_bytes.view(np.int32),
            packed_offsets[chunk_offsets.searchsorted(byte_offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Concatenate the token bytes for each sequence of ids, skipping unknown ids."""
        data, token_offsets = flatten_bytes(
            self._strings.take(np.where((ids >= 0) & (ids < self.size), ids, self.size))
        )
        return to_binary_array(data, token_offsets[offsets])

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to one pre-token in O(n log n), lowest rank first and leftmost on ties.

        Symbols form a doubly linked list with a single sentinel node for both ends. Each heap entry packs
        a rank and a position into one integer. The heap uses lazy deletion: an entry is skipped as stale
        if it no longer matches `active_entries` at its position.
        """
        ranks, size = self._ranks, len(pretoken)
        symbols = [*map(self._byte_ids.__getitem__, pretoken), _NO_SYMBOL]
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        active_entries = [None] * (size + 1)
        heap = []
        for left in range(size - 1):
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None:
                active_entries[left] = entry = rank * size + left
                heap.append(entry)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            if active_entries[left := entry % size] != entry:
                continue
            prev_pos = prev_links[left]
            right = next_links[left]
            symbols[left] = merged = self._merged[entry // size]
            next_links[left] = next_pos = next_links[right]
            prev_links[next_pos], symbols[right] = left, _NO_SYMBOL
            active_entries[prev_pos] = active_entries[left] = active_entries[right] = (
                None
            )
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                active_entries[prev_pos] = entry = rank * size + prev_pos
                heappush(heap, entry)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                active_entries[left] = entry = rank * size + left
                heappush(heap, entry)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _pack(self, chunk: bytes) -> bytes:
        """Encode a chunk as packed 32-bit token ids, caching the result for short chunks."""
        if chunk.removeprefix(b" ").isalpha():
            ids = self.merge(chunk)
        else:
            ids = []
            for i, text in enumerate(
                self._around_special.split(chunk.decode(errors="replace"))
            ):
                for pretoken in [text] if i % 2 else _pretokenize(text):
                    ids += (
                        [self._special[pretoken]]
                        if i % 2
                        else self.merge(pretoken.encode())
                    )
        packed = array("I", ids).tobytes()
        if len(chunk) <= _MEMO_CHUNK_BYTES:
            self._memo[chunk] = packed
        return packed


def load_codec(
    path: str | Path | None = None, *, special_tokens: bool = True
) -> BytePairCodec:
    """Load a byte-level BPE codec from a `tokenizers` JSON file.

    If `special_tokens` is False, special tokens are encoded as ordinary text.
    """
    config = json.loads(
        Path(path or tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    _require_plain_byte_level(config)
    unicode_to_byte = _byte_alphabet()

    def token_to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: token_to_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    return BytePairCodec(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in merge_pairs],
        added_tokens if special_tokens else {},
    )


def encode_documents(documents_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` without truncating, padding or inserting special tokens. Null or empty text has no tokens."""
    broadcast_codec = share(documents_df.sparkSession, codec)
    return add_columns(
        documents_df,
        lambda block: [to_list_array(*broadcast_codec.value.encode(block["text"]))],
        "token_ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into `decoded`. Nulls and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def decode_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = flatten_lists(block["token_ids"])
        return [codec.decode(ids.fill_null(_NO_SYMBOL).to_numpy(), offsets)]

    return _as_text(
        add_columns(encoded_df, decode_block, "decoded binary", sized_by="token_ids")
    )


def encode_and_decode(
    documents_df: DataFrame, codec: BytePairCodec, *, packed: bool = False
) -> DataFrame:
    """Replace `text` with `n_tokens`, `token_ids` and the round-tripped `decoded` text in a single pass.

    If `packed` is True, the ids are stored as one binary value of little-endian 32-bit integers, the layout
    that training jobs memory-map. Null or empty text produces no ids and an empty string. Long text is never
    truncated. Rows are encoded independently, so null or duplicate document ids have no effect. Existing
    columns with the same names as the outputs are overwritten.
    """
    broadcast_codec = share(documents_df.sparkSession, codec)

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_codec.value.encode(block["text"])
        ids_column = (
            to_binary_array(np.asarray(ids, "<i4").view(np.uint8), 4 * offsets)
            if packed
            else to_list_array(ids, offsets)
        )
        return np.diff(offsets), ids_column, broadcast_codec.value.decode(ids, offsets)

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return _as_text(add_columns(documents_df, round_trip_block, schema, drop=["text"]))


def _as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens.

    Unicode versions classify recently added characters differently, so text with unusual characters falls
    back to the `tokenizers` pre-tokenizer.
    """
    if text.lstrip().isprintable():
        return _PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _chunk_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return chunk boundaries that never split a pre-token.

    Boundaries fall between texts, at the start of whitespace, and between a lowercase letter and a period or comma.
    """
    is_non_space = is_between(data, "!", "~")
    is_non_space[1:] |= is_between(
        data[:-1], "\xc3", "\xdf"
    )  # Continuation bytes of U+00C0 to U+07FF, never whitespace.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_whitespace(data[1:])
    is_boundary[1:-1] |= is_between(data[:-1], "a", "z") & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[byte_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[int, int]:
    """Return the translation table from vocabulary file code points to unprintable bytes.

    Vocabulary files store printable bytes as is and map the rest to consecutive code points from U+0100.
    """
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + i: byte for i, byte in enumerate(unprintable)}


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported += [
            *map(token.get, ("single_word", "lstrip", "rstrip")),
            regex.search(r"[\s.,]", token["content"]),
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix, suffix or dropout."
        )
