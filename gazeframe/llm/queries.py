"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.llm import bpe
from gazeframe.llm.decontamination import decontaminate
from gazeframe.llm.html_extraction import extract_main_text
from gazeframe.llm.jaccard_join import find_near_duplicate_groups
from gazeframe.llm.junk_classifier import train_junk_classifier, extract_visible_text
from gazeframe.llm.lexicon_learning import learn_lexicon
from gazeframe.llm.licenses import scan_licenses
from gazeframe.llm.line_dedup import remove_boilerplate
from gazeframe.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from gazeframe.llm.quality import assess_quality
from gazeframe.llm.toxicity import Lexicon, score_toxicity
from gazeframe.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    has_spam_host,
    classify_urls,
)
from gazeframe.session import limit_arrow_batches

TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    Every job starts here, so this also limits Arrow batch sizes to let externally created sessions handle long texts.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_corpus_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Learn the toxicity lexicon from the labels that are not held out."""
    return learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, divergence from its language reference, and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices with their positions, and its distinct licenses, comma-separated."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.col("licenses").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_corpus_lexicon(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_toxic_terms",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines shared by many sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule or by its host's reputation, which is based on the host's bad pages.

    A page is bad if a classifier trained on the quality labels flags it as junk, or if its hostname looks like spam.
    """
    docs, labels, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "labels", "pages")
    )
    is_junk = train_junk_classifier(docs, labels, F.col("quality") == 0).is_junk(
        extract_visible_text(F.col("html"))
    )
    return classify_urls(
        pages, F.when(has_spam_host(F.col("url")), True).otherwise(is_junk), URL_RULES
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_corpus_vocabulary(tokenizer_dir)
    return bpe.encode(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document overlaps the benchmark, and a digest of the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(docs, benchmark, close_seams=False).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the container path that its host uses for main content."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )
