"""Small corpora that are made up for the tests."""

from __future__ import annotations

import functools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelframes.llm.tokens import tokenizer_path
from modelframes.session import create_local_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()
_STOP_WORDS = "the of and a in to is".split()
# Null, empty, blank and non-ASCII texts, null and extreme IDs, a duplicate ID and a duplicate row.
EDGE_CASE_ROWS: list[Document] = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n "),
    (None, "a text without an id"),
    (None, None),
    (2**62, "Ünïcode 東京 😀 é   İ \x00 end"),
    (-2, "one id with two texts"),
    (-2, "the other text of that id"),
    (-1, "a row delivered twice"),
    (-1, "a row delivered twice"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id size item bin group lot shard digest copy node class found more row key term score label block tie count length
    ids piece n_words n_hit pii_spans first_id""".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences of synthetic words and stop words."""
    words = []
    for _ in range(n_words):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_local_df(spark, records, "doc_id bigint, text string").repartition(
        n_partitions
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        }
    )


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    """Tokenize the whole text in a single call and append ``end_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
