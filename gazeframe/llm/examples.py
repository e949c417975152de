"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return up to ``max_examples`` rows of ``id``, boolean ``label`` and ``text``, sampled by id hash.

    NULL ids and labels are ignored. Rows are deduplicated by id, keeping the maximum label and text.
    """
    labels = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = F.broadcast(
        labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    return (
        docs.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
