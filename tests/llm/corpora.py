"""Helpers for building small synthetic test corpora. All words are generated from random letters."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "label",
    "block",
    "size",
    "kind",
    "start",
    "page",
    "rate",
    "spans",
    "count",
    "a.b",
)


class TextGenerator:
    """Generates random text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(
        self, seed: int, alphabet: str = "abcdefghilmnoprstu", n_words: int = 2000
    ):
        self.random = random.Random(seed)
        self._words = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 8)))
            for _ in range(n_words)
        ]
        self._weights = [1 / (rank + 3) for rank in range(n_words)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + 1] = self.random.choice(
                [[], self.words(1), [words[pos], *self.words(1)]]
            )
        return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang]) tuples, coalesced to three partitions."""
    full_rows = [
        (doc_id, text, *(lang or [None]), "web", text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, full_rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def labels(
    spark: SparkSession, column: str, labels_by_id: Mapping[int | None, int | None]
) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", column: "int"}, labels_by_id.items())
