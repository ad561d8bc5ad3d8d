"""Builders for test corpora. All texts, languages, sites and toxic terms are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ri mo tu sen la pi no va de ku shi".split(),
    "bb": "strö berg üch keit schw ung ähl zwi pf ent gro mach".split(),
    "cc": "ña que cio llo és dad güe ar ibo ez ual tré".split(),
    "dd": "жи ло ван ст ка ну пре ом ды ще бра ют".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 345",
    "\x00 nul \x1c\x85\xa0  odd spaces",
    "It's <s> and <|endoftext|>, isn't it?  \n\n  ▁Yes▁ ",
    "ÉCOLE école İ ß 日本語のテキスト 😀😀 é",
    "a" * 3001,
    " " * 1500 + "x",
    "same line\nsame line\n\n \nsame line\r\nother",
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables, sentences = SYLLABLES[lang], []
    while num_words > 0:
        length = min(rng.randint(4, 12), num_words)
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(f"{sentence.capitalize()}.{rng.choice(' ' * 3 + chr(10))}")
        num_words -= length
    return "".join(sentences).strip()


def generate_random_texts(
    rng: random.Random, count: int, alphabet: Iterable[str], longest: int = 60
) -> list[str]:
    """Generate short random texts from a small alphabet so that ties and duplicates are common."""
    symbols = list(alphabet)
    return [
        "".join(rng.choices(symbols, k=rng.randrange(longest))) for _ in range(count)
    ]


def document_rows(rows: Iterable[str | dict | None]) -> list[dict]:
    """Build document rows, defaulting to sequential IDs from 0 and a single language and source."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return [
        {
            "doc_id": doc_id,
            "lang": "aa",
            "source": "web",
            "n_chars": row["text"] and len(row["text"]) or 0,
            **row,
        }
        for doc_id, row in enumerate(records)
    ]


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    return make_df(spark, document_rows(rows), DOCUMENT_SCHEMA)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
