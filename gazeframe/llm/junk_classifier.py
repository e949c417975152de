"""Classify unlabelled pages as junk, using a model trained on labelled documents.

A few language-independent text features are each discretized into bins. Spark counts the junk and non-junk
examples per combination of bins, and a logistic regression with one weight per bin edge is fitted to those
counts. The model is applied as a column expression, so scoring a crawl runs entirely in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.columns import let, text_or_empty, with_struct_fields
from gazeframe.llm.examples import sample_labelled_examples

MAX_EXAMPLES = 20_000

# Inclusive lower bin edges for each feature.
FEATURE_BIN_EDGES = {
    "n_words": (5, 10, 15, 20, 30, 50, 100, 300, 1000),
    "word_length": (3, 4, 5, 6, 7, 8, 10, 15),
    "symbols_per_word": (0.01, 0.03, 0.1, 0.3, 1),
    "distinct_words": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "distinct_word_pairs": (0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95),
    "doubled_words": (0.03, 0.1, 0.3, 0.6),
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style|title|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
    r"|&(?!amp;)#?\w{1,8};"
)
_PRIOR_VARIANCE = 4.0
_NEWTON_STEPS = 100


def extract_visible_text(html: Column) -> Column:
    """Approximate a page's visible text by stripping its markup, navigation and footer."""
    return F.replace(
        F.regexp_replace(html, _MARKUP_PATTERN, " "), F.lit("&amp;"), F.lit("&")
    )


def extract_text_features(text: Column) -> Column:
    """Return a struct of the features in ``FEATURE_BIN_EDGES``, or NULL for a text without words."""

    def build_features(content: Column, words: Column) -> Column:
        n_words = F.size(words)
        bigrams = F.transform(
            words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
        )
        features = {
            "n_words": n_words.cast("double"),
            "word_length": F.length(F.concat_ws("", words)) / n_words,
            "symbols_per_word": F.regexp_count(content, F.lit("[#*$%&|<>]")) / n_words,
            "distinct_words": F.size(F.array_distinct(words)) / n_words,
            "distinct_word_pairs": F.size(F.array_distinct(bigrams)) / n_words,
            "doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            )
            / n_words,
        }
        return F.when(
            n_words > 0,
            F.struct(*(value.alias(name) for name, value in features.items())),
        )

    return let(
        text,
        lambda content: let(
            F.regexp_extract_all(content, F.lit(r"\S+"), 0),
            lambda w: build_features(content, w),
        ),
    )


@dataclass(frozen=True)
class JunkClassifier:
    """Logistic model whose log-odds of junk are ``bias`` plus the weight of each bin edge at or below its feature."""

    bias: float
    weights: Mapping[str, Sequence[float]]

    def log_odds(self, text: Column) -> Column:
        """Return the log-odds that the text is junk, or NULL for a text without words."""

        def compute_logit(features: Column) -> Column:
            contributions = (
                F.element_at(
                    F.lit([0.0, *np.cumsum(self.weights[name]).tolist()]),
                    _bin_index(features, name) + 1,
                )
                for name in FEATURE_BIN_EDGES
            )
            return F.when(features.isNotNull(), sum(contributions, F.lit(self.bias)))

        return let(extract_text_features(text), compute_logit)

    def is_junk(self, text: Column) -> Column:
        """Return whether the text is more likely junk than not, or NULL for a text without words."""
        return self.log_odds(text) > 0


def _bin_index(features: Column, name: str) -> Column:
    """Return a feature's bin index: the number of its bin edges at or below its value."""
    return F.size(
        F.filter(
            F.lit([float(edge) for edge in FEATURE_BIN_EDGES[name]]),
            lambda edge: edge <= features[name],
        )
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, n_junk: np.ndarray, n_total: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior to aggregated counts, using damped Newton steps."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (n_junk - n_total * probs) - weights / _PRIOR_VARIANCE
        )
        neg_hessian = (
            design_matrix.T * (n_total * probs * (1 - probs))
        ) @ design_matrix + np.eye(len(weights)) / _PRIOR_VARIANCE
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights


def train_junk_classifier(
    docs: DataFrame,
    labels: DataFrame,
    is_junk: Column,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JunkClassifier:
    """Train a classifier on at most ``max_examples`` documents, labelled by evaluating ``is_junk`` on ``labels``.

    Labels with a NULL id or value, and NULL or empty texts, are ignored; long texts are not truncated. A
    duplicate id counts once, as junk if any of its labels is junk. Other columns are ignored. With no training
    examples, the model classifies nothing as junk.
    """
    examples = sample_labelled_examples(
        docs.select(
            F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        ),
        labels.select(F.col(id_column).alias("id"), is_junk.alias("label")),
        max_examples,
    )
    features_df = with_struct_fields(
        examples, F.struct(extract_text_features(F.col("text")).alias("measures"))
    ).dropna()
    bin_columns = (
        _bin_index(F.col("measures"), name).alias(name) for name in FEATURE_BIN_EDGES
    )
    counts = (
        features_df.select("label", *bin_columns)
        .groupBy(*FEATURE_BIN_EDGES)
        .agg(F.count_if("label"), F.count("*"))
    )
    count_rows = sorted(counts.collect())
    *bins_by_feature, n_junk, n_total = (
        np.array(count_rows, float).reshape(-1, len(FEATURE_BIN_EDGES) + 2).T
    )
    indicators = [
        bins[:, None] > np.arange(len(edges))
        for bins, edges in zip(bins_by_feature, FEATURE_BIN_EDGES.values())
    ]
    weights = _fit_logistic_regression(
        np.hstack([np.ones((len(n_total), 1)), *indicators]), n_junk, n_total
    )
    bias, *feature_weights = np.split(
        weights, np.cumsum([1, *map(len, FEATURE_BIN_EDGES.values())])[:-1]
    )
    return JunkClassifier(
        float(bias[0]),
        {
            name: w.tolist()
            for name, w in zip(FEATURE_BIN_EDGES, feature_weights, strict=True)
        },
    )
