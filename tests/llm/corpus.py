"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
_SYLLABLES = "ba do ki lu me no pa ri sé tü va zo".split()
_COMMON_WORDS = "the of and to in".split()

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = """
    score size copies row content digest fingerprint root length offset sequence_id item piece ids n_tokens n_bytes
    sketch label term key count rank weight document host path rule verdict _salt _rank a.b c`d
""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice([rare_word, rare_word, rng.choice(_COMMON_WORDS)]) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


LONG_TEXT = generate_text(random.Random(0), 250_000)
_DUPLICATE_TEXT = generate_text(random.Random(1), 60)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "One", "b"),
    (5, LONG_TEXT, "b"),
    (6, _DUPLICATE_TEXT, "a"),
    (6, _DUPLICATE_TEXT, "a"),
    (7, _DUPLICATE_TEXT, None),
    (7, "another text under the same id", "b"),
    (None, "a\x0btext\x0cWITHOUT\x1can\xa0id,\x85 Ünïcödé 😀", "a"),
    (None, None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a map column, a type that Spark can neither compare nor hash."""
    return df.select(
        "*",
        *(
            create_map(lit("name"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def assert_conflicting_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    row = df.first().asDict()
    assert len(row) == len(df.columns)
    assert all(
        row[name] == {"name": name}
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    )
