"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "version",
    "row",
    "kept",
    "hash",
    "place",
    "spans",
    "node",
    "count",
    "stratum",
    "n_words",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate ``num_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blank and very long texts, duplicate rows and IDs, and unusual characters."""
    duplicate_text = generate_text(901, 90)
    return [
        (-5, None),
        (None, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, duplicate_text),
        (903, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(902, 70)),
        (904, generate_text(903, 40)),
        (904, generate_text(904, 45)),
        (905, "Ünï  CÖDE 名前 😀😀 it's  \x1c\x00 <|endoftext|> İ ΟΔΟΣ é ́a 12³"),
        (906, generate_text(905, 30_000)),
        (907, "z" * 3_000),
        (2**62, "one"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with frequently null metadata columns and extra columns with conflicting names."""
    full_rows = [
        (
            doc_id,
            text,
            (None, "en")[(doc_id or 0) % 2],
            None,
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    return create_df(spark, DOCUMENT_COLUMNS, full_rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def _make_word(word_id: int) -> str:
    syllables = ["ta", "ri", "mon", "el", "su", "ka", "do", "ing", "é", "pra"]
    return "".join(syllables[int(digit)] for digit in f"{word_id:02d}")
