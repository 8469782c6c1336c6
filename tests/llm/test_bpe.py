import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import collect_checked, digest, with_conflicting_columns
from wardlight.llm.bpe import decode_documents, encode_documents, load_codec
from wardlight.llm.inputs import tokenizer_file
from wardlight.llm.queries import token_digests
from wardlight.sources.literals import create_small_dataframe


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_token_ids_match_reference_tokenizer(codec, library):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2009\u2028\u3000aé9²!.,à語",
        "  ",
        "'s",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [
        f"{chr(code_point)}'s{chr(code_point)}1"
        for code_point in [*range(0x3000), *range(0x10000, 0x34000, 37)]
    ]
    texts += ["ab" * 50_000, " " * 5000 + "x", "=" * 9999]
    ids, offsets = codec.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_digests_match_reference_tokenizer(spark, odd_folder, rows, library):
    expected = [
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(library.decode(ids, False)),
        )
        for doc_id, ids in (
            (row[0], reference_token_ids(library, row[1])) for row in rows
        )
    ]
    assert_same_rows(token_digests(spark, odd_folder), expected)


def test_encode_decode_round_trip(documents, codec):
    decoded_df = decode_documents(
        encode_documents(
            with_conflicting_columns(documents, "token_ids", "DECODED"), codec
        ),
        codec,
    )
    assert all(
        decoded == (original or "")
        for original, decoded in collect_checked(decoded_df, "text", "decoded")
    )


def test_decodes_null_invalid_and_incomplete_token_ids(spark, codec, library):
    partial_emoji_ids = reference_token_ids(library, "😀")[:1]
    id_lists = [None, [], [64, None, -1, 10**6, 65], partial_emoji_ids]
    decoded_df = decode_documents(
        create_small_dataframe(
            spark, [[ids] for ids in id_lists], "token_ids array<int>"
        ),
        codec,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        library.decode(partial_emoji_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(tokenizer_file("word_bpe_49k.json"))
