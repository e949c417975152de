"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous stage's full output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the side tables ``labels``
and ``benchmark``. All but the last preserve the schema of ``docs`` and pass extra columns through unchanged,
regardless of their names. No stage truncates long texts, and empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.llm import bpe
from gazeframe.llm.decontamination import decontaminate
from gazeframe.llm.jaccard_join import drop_near_duplicates
from gazeframe.llm.line_dedup import remove_boilerplate
from gazeframe.llm.queries import (
    TOXICITY_THRESHOLD,
    learn_corpus_lexicon,
    load_corpus_vocabulary,
    read_table,
)
from gazeframe.llm.toxicity import score_toxicity
from gazeframe.sources.scratch import materialize

MAX_CONTAMINATED_SHARE = 0.5


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the full row in a struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("original"))


def _apply_text_updates(
    df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Restore the original rows, updating ``text`` and ``n_chars`` where ``is_changed`` is true."""
    updated_row = (
        F.col("original")
        .withField("text", new_text)
        .withField("n_chars", F.length(new_text).cast("long"))
    )
    return df.select(
        F.when(is_changed, updated_row).otherwise(F.col("original")).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. NULL and empty texts are kept; duplicate rows are treated identically."""
    scored_df = score_toxicity(
        _with_original_row(docs), learn_corpus_lexicon(spark, docs, sf_dir)
    )
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("original.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document containing them, and drop remnants.

    Keeping the first occurrence preserves one copy of a widely duplicated article. A remnant is a document left
    blank, or reduced to the few edited lines of a near duplicate, which the next stage could no longer match to
    the article. A document with original content is kept no matter how much is removed. Texts that were NULL or
    empty are kept, and duplicate rows are treated identically.
    """
    cleaned_df = remove_boilerplate(
        _with_original_row(docs), keep_first=True, drop_remnants=True
    )
    return _apply_text_updates(cleaned_df, F.col("n_lines_removed") > 0, F.col("text"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id.

    Rows with no words or a NULL id are kept.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated.

    NULL and empty texts are kept, and duplicate rows are treated identically.
    """
    decontaminated_df = decontaminate(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    filtered_df = decontaminated_df.filter(
        F.col("n_hit") <= MAX_CONTAMINATED_SHARE * F.col("n_words")
    )
    return _apply_text_updates(filtered_df, F.col("n_hit") > 0, F.col("clean_text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its packed ``token_ids``, token count and decoded text.

    NULL and empty texts have no tokens. Duplicate rows are each encoded and returned. Extra columns are dropped.
    """
    encoded_df = bpe.encode(
        docs, load_corpus_vocabulary(), packed=True, round_trip=True
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
