"""Helpers and small corpora for the text operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.operators.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases: null, empty, blank, punctuation only, non-BMP characters and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "?!...",
    "one",
    "😀 𝒜 é\u0301 漢字 😀",
    "a\x0bb\x0cc\x1cd\x85e\xa0f g\x00h",
]

# Names the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "id fields document cut earlier finding line position slot n_slots load rank size word words host path "
    "rule n_words n_tokens toxicity secrets licenses spans clean_text token_ids decoded original row count"
).split()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0. ``columns`` overrides the default column values."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "site",
            "n_chars": len(text or ""),
        }
        | {name: values[i] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def assert_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that the columns added by ``with_colliding_columns`` are unchanged, except for ``output_columns``."""
    assert len(set(result.columns)) == len(result.columns)
    passthrough_columns = [
        name for name in COLLIDING_COLUMN_NAMES if name not in output_columns
    ]
    assert {
        value for row in result.select(passthrough_columns).collect() for value in row
    } == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )


def generate_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words with a low probability of duplicates."""
    return [
        "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4))
        for _ in range(n)
    ]


def generate_prose(
    rng: random.Random, n_words: int, stopwords: str = "the of and to in is that it"
) -> str:
    """Generate sentences of random words, about a third of which are drawn from ``stopwords``."""
    words = [
        rng.choice(stopwords.split()) if rng.random() < 1 / 3 else word
        for word in generate_words(rng, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
