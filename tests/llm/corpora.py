"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.literals import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th ing er ou ble an".split(),
    "de": "sch ung ei ü keit ß".split(),
    "ja": "の に は を 語 た".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 34 !?",
    "\0\0 a\0",
    "a\u00a0b\u2003 c\x85\n\x1c d",
    "ÉCOLE İ ß 😀😀 👩\u200d👩\u200d👧",
    "it's  we'LL\n\n\n x  \r\ny ",
    "\ufffd",
    "a<|endoftext|>b <|endoftext|> \n<|endoftext|><|endof",
    "a" * 700,
    "ab" * 51,
    "ha " * 300,
    "same line\nsame line\r\n\n \nsame line\n \n",
]

INTERNAL_COLUMN_NAMES = (
    "id digest start end anchor content places shard count label token root node value tile segment length block "
    "weight offset path rank pattern _0 _1 a.b"
).split()
"""Names likely to collide with an operator's intermediate columns."""


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return (
        "".join(word + rng.choices([" ", ".\n"], [15, 1])[0] for word in words).rstrip(
            " .\n"
        )
        + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, shared passages, a very long text, and null and duplicate ids."""
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    page = generate_text(rng, 400, "de")
    labelled_texts = [(text, None) for text in EDGE_CASE_TEXTS]
    labelled_texts += [
        (generate_text(rng, rng.randint(30, 200), lang), lang)
        for lang in [*SYLLABLES] * 12
    ]
    labelled_texts += [
        (f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}", "en")
        for _ in range(12)
    ]
    labelled_texts += [(page, "de")] * 4 + [
        (f"{page[:offset]}ö{page[offset + 1:]}", "de")
        for offset in range(50, 1500, 100)
    ]
    labelled_texts += [
        (passage.replace(" ", " \t"), "en"),
        (f"{passage} {passage}", "en"),
        (generate_text(rng, 20_000), "en"),
    ]
    ids = rng.sample(range(-20, 1000), len(labelled_texts))
    rows = [(doc_id, text, lang) for doc_id, (text, lang) in zip(ids, labelled_texts)]
    rows += [rows[20], rows[20], (ids[25], generate_text(rng, 80), "en")]
    rows += [(None, passage, "en"), (None, generate_text(rng, 80), "en")]
    return [
        (
            *row,
            rng.choice(["web", "web", "Books", "é", "code", None]),
            len(row[1] or ""),
        )
        for row in rows
    ]


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at zero."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns for `INTERNAL_COLUMN_NAMES`, which operators must preserve, and for `output_columns`."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def collect_checked(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns`, asserting that column names are unique and the sentinel columns are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return [tuple(row[name] for name in columns) for row in rows]
