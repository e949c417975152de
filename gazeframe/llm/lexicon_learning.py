"""Extend and reweight a toxicity lexicon from labelled documents.

Spark finds candidate words and stems that are much more frequent in toxic examples than in clean ones. A
sparse logistic regression then selects the few that predict the labels and fits their weights.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.examples import sample_labelled_examples
from gazeframe.llm.toxicity import Lexicon, TermMatcher, normalize_text, sigmoid
from gazeframe.operators.groups import measure
from gazeframe.sources.scratch import materialize

MAX_EXAMPLES = 10_000

_STEM_LENGTHS = range(3, 11)
_MIN_CONTEXTS = 3
_MIN_ENRICHMENT = 3.0
_WEIGHT_GRID = np.array(
    [0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5, 6, 7, 8, 10, 12, 14, 16, 20]
)
_PRIOR_VARIANCE = 100.0
_COORDINATE_DESCENT_PASSES = 12


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and materialize their normalized texts and labels."""
    texts = sample_labelled_examples(docs, labels, max_examples).withColumnRenamed(
        "label", "toxic"
    )
    normalized = with_arrow_columns(
        texts,
        [F.col("text")],
        lambda batch: [[normalize_text(text) for text in batch.to_pylist()]],
        "folded string",
    )
    return materialize(normalized.select("id", "toxic", "folded"))


def _find_candidate_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems over-represented in toxic examples, by descending Poisson likelihood ratio.

    A word counts once per distinct pair of adjacent words, so duplicate documents and lines do not inflate its score.
    """
    words = F.col("words")
    shifted_words = (
        F.slice(words, start, F.size(words) - 2).alias(f"w{start}")
        for start in (1, 2, 3)
    )
    contexts = (
        examples.select("toxic", F.split("folded", " ").alias("words"))
        .select("toxic", F.inline(F.arrays_zip(*shifted_words)))
        .select("toxic", F.col("w2").alias("word"), F.hash("w1", "w3"))
        .distinct()
    )
    word_counts = measure(
        contexts.groupBy("word").agg(
            F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n")
        ),
        toxic_share="sum(n_toxic) / sum(n)",
    )
    toxic_share = word_counts.facts["toxic_share"]
    if not toxic_share or toxic_share == 1:
        return []
    word = F.col("word")
    n_total = F.col("n")
    n_toxic = F.col("n_toxic")
    stems = (
        F.when(F.length(word) >= k, F.concat(word.substr(1, k), F.lit("*")))
        for k in _STEM_LENGTHS
    )
    terms = word_counts.df.withColumn(
        "term", F.explode(F.array_compact(F.array(word, *stems)))
    )
    terms = terms.groupBy("term").agg(
        F.sum(n_toxic).alias("n_toxic"), F.sum(n_total).alias("n")
    )
    expected = (n_total - n_toxic + 1) * toxic_share / (1 - toxic_share)
    log_likelihood_ratio = n_toxic * F.log(n_toxic / expected) - n_toxic + expected
    candidates = terms.filter(
        (n_toxic >= _MIN_CONTEXTS) & (n_toxic >= _MIN_ENRICHMENT * expected)
    )
    return [
        term
        for _, term in sorted(
            candidates.select(-log_likelihood_ratio, "term").collect()
        )
    ]


def _count_terms(examples: DataFrame, matcher: TermMatcher) -> pa.Table:
    """Collect each example's label, word count, and distinct ``terms`` with their ``counts``."""

    def count_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        term_counts = [
            np.unique(np.array(matcher.find(text), int), return_counts=True)
            for text in texts
        ]
        return [[text.count(" ") - 1 for text in texts], *zip(*term_counts)]

    counts_df = with_arrow_columns(
        examples,
        [F.col("folded")],
        count_batch,
        "n_words long, terms array<long>, counts array<long>",
    )
    return counts_df.drop("folded").toArrow().sort_by("id")


def _fit_weights(
    examples: pa.Table, prior: np.ndarray, seed: Lexicon
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent on the regularized logistic loss.

    Weights are shrunk towards ``prior``. A term with no prior weight also incurs a multiple-testing
    penalty: it must reduce the loss by more than the best of this many candidates would by chance.
    """
    is_toxic = examples["toxic"].to_numpy()
    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    row_indices = terms.value_parent_indices().to_numpy()
    term_indices = terms.flatten().to_numpy()
    values = (
        counts.flatten().to_numpy()
        * seed.length_factor(examples["n_words"].to_numpy())[row_indices]
    )
    order = np.argsort(term_indices, kind="stable")
    entries_by_term = np.split(
        order, np.searchsorted(term_indices[order], np.arange(1, len(prior)))
    )
    penalties = (_WEIGHT_GRID - prior[:, None]) ** 2 / (2 * _PRIOR_VARIANCE)
    penalties += math.log(len(prior) + 1) * np.outer(prior == 0, _WEIGHT_GRID > 0)

    weights, bias = prior.copy(), seed.bias
    weighted_sums = np.bincount(
        row_indices, values * weights[term_indices], len(is_toxic)
    ).astype(float)
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for term in range(len(prior)):
            rows = row_indices[entries_by_term[term]]
            feature = values[entries_by_term[term]]
            sums_without_term = weighted_sums[rows] - weights[term] * feature
            logits = bias + sums_without_term + np.outer(_WEIGHT_GRID, feature)
            losses = np.logaddexp(0, np.where(is_toxic[rows], -logits, logits)).sum(
                axis=1
            )
            weights[term] = _WEIGHT_GRID[np.argmin(losses + penalties[term])]
            weighted_sums[rows] = sums_without_term + weights[term] * feature
        probs = sigmoid(bias + weighted_sums)
        step = ((probs - is_toxic).sum() + bias - seed.bias) / (
            (probs * (1 - probs)).sum() + 1
        )
        bias -= float(np.clip(step, -1, 1))
    return weights, bias


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Reweight and extend the ``seed`` lexicon, training on the documents labelled 1 or 0 in ``labels``.

    At most ``max_examples`` labelled documents are used, untruncated, and only their sparse counts of the
    candidate terms are collected to the driver. Candidates are selected by threshold, with no cap on their
    number; ties are tried in alphabetical order. NULL and empty texts count as examples with no terms.
    Labels with a NULL id or value are ignored. A duplicate id counts once, as toxic if any of its labels
    is toxic. Other columns are ignored. With no training examples, ``seed`` is returned unchanged.
    """
    examples = _prepare_examples(
        docs.select(
            F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        ),
        labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).cast("boolean").alias("label"),
        ),
        max_examples,
    )
    if examples.isEmpty():
        return seed
    terms = list(dict.fromkeys([*seed.weights, *_find_candidate_terms(examples)]))
    prior = np.array([seed.weights.get(term, 0.0) for term in terms])
    weights, bias = _fit_weights(
        _count_terms(examples, TermMatcher(terms, seed.exceptions)), prior, seed
    )
    return replace(
        seed,
        weights={t: w for t, w in zip(terms, weights.tolist(), strict=True) if w},
        bias=bias,
    )
