"""Score documents by masked pseudo-likelihood, using a model trained on the corpus itself.

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are
summed. The ``window_network`` encodes words by their spelling, so the vocabulary is unbounded. It predicts a
word's lift (its probability in context relative to its unigram probability), and exact corpus counts supply
the unigram probability. ``shard_training`` trains the network on every word in the corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.shard_training import TrainingConfig, train_network
from gazeframe.llm.window_network import Network, compute_log_lifts
from gazeframe.llm.word_counts import HeadCounts, count_words, split_by_frequency
from gazeframe.llm.words import ALPHANUMERIC, split_words
from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.reduction import sum_over_batches
from gazeframe.operators.skew import skew_aware_join
from gazeframe.operators.tables import get_unique_column_name
from gazeframe.session import run_concurrently
from gazeframe.sources.scratch import materialize


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, corpus moments, and word counts split into an in-memory head (``held``) and a ``tail`` table."""

    network: Network
    moments: np.ndarray
    held: HeadCounts
    tail: MaterializedTable


def _sum_moments(network: Network, counts: pa.RecordBatch) -> np.ndarray:
    return network.summed_moments(counts["word"], counts["n"].to_numpy()).ravel()


def train_masked_model(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MaskedLanguageModel:
    """Count words and train on the full corpus. The model is independent of row order and partitioning.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. NULL and empty texts
    have no words, and long texts are not truncated. Duplicate rows are all counted but trained on once. Ids only
    distribute identical texts across shards, and may be NULL. A corpus without words gives an untrained model.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    network, counts = run_concurrently(
        docs.sparkSession,
        lambda: train_network(texts, training),
        lambda: materialize(count_words(texts.drop("id"))),
    )
    moment_sums = sum_over_batches(counts, partial(_sum_moments, network))
    dim = training.width + 1
    moments = (
        np.eye(dim)
        if moment_sums is None
        else moment_sums.reshape(dim, dim) / moment_sums[-1]
    )
    return MaskedLanguageModel(
        network, moments, *split_by_frequency(counts, training.max_held_words)
    )


def _score_with_head_counts(
    network: Network, moments: np.ndarray, held: HeadCounts, texts: pa.Array
) -> list:
    """Return each text's token count, log-likelihood excluding tail counts, and words to look up in the tail."""
    words = split_words(texts, ALPHANUMERIC)
    (log_probs, missing_words), lengths = held.log_frequencies(words), np.diff(
        words.bounds
    )
    log_probs += compute_log_lifts(network, moments, network.spell_texts(words))
    return [
        lengths,
        np.bincount(
            np.repeat(np.arange(len(texts)), lengths), log_probs, len(texts)
        ).astype(float),
        missing_words,
    ]


def _score_texts(texts: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Compute ``n_tokens`` and ``log_likelihood`` for each distinct ``id`` and ``text_hash``."""
    score_batch = partial(
        _score_with_head_counts, model.network, model.moments, model.held
    )
    partial_scores = with_arrow_columns(
        texts,
        [F.col("text")],
        score_batch,
        "n_tokens long, term double, missing array<binary>",
    )
    partial_scores = materialize(partial_scores.drop("text"))
    missing_words = partial_scores.select(
        "id", "text_hash", F.explode("missing").alias("word")
    )
    tail_counts = skew_aware_join(
        missing_words, model.tail, "word", F.struct("id", "text_hash"), "inner"
    )
    terms = tail_counts.select("id", "text_hash", F.log("n").alias("term"))
    terms = partial_scores.drop("missing").unionByName(terms, allowMissingColumns=True)
    n_copies = F.count("n_tokens")
    return terms.groupBy("id", "text_hash").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.sum("term") / n_copies).alias("log_likelihood"),
    )


def score_pseudo_likelihood(
    docs: DataFrame,
    model: MaskedLanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (natural log, summed over all words) and ``pseudo_perplexity``.

    Out-of-vocabulary words get a count of 1. NULL and empty texts have no tokens, a log-likelihood of 0
    and a NULL perplexity. Long texts are not truncated, and context windows never span two texts. Every
    row is scored regardless of its id, and duplicates get the same score. Other columns pass through, but
    existing columns with these three names are overwritten. Empty input gives an empty result.
    """
    text = text_or_empty(text_column)
    key_fields = [F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")]
    key_column = get_unique_column_name(docs, "document")
    score_column = get_unique_column_name(docs, "score")
    scores = _score_texts(
        docs.select(*key_fields, text.cast("binary").alias("text")), model
    )
    scores = scores.select(
        F.struct("id", "text_hash").alias(key_column),
        F.struct("n_tokens", "log_likelihood").alias(score_column),
    )
    scored_docs = docs.withColumn(key_column, F.struct(*key_fields)).join(
        measure(scores).as_lookup(), key_column, "left"
    )
    n_tokens = F.col(score_column)["n_tokens"]
    log_likelihood = F.col(score_column)["log_likelihood"]
    return scored_docs.withColumns(
        {
            "n_tokens": n_tokens,
            "log_likelihood": log_likelihood,
            "pseudo_perplexity": F.exp(-F.try_divide(log_likelihood, n_tokens)),
        }
    ).drop(key_column, score_column)
