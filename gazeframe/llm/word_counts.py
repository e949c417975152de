"""Exact word counts for the full vocabulary of a corpus.

Tasks keep the counts of a bounded number of frequent words (the head) in memory. The long tail grows with
the corpus, so it stays in a table and is looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import lengths_to_offsets, iter_slices
from gazeframe.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from gazeframe.operators.groups import MaterializedTable
from gazeframe.operators.skew import materialize_lookup

# Longer words go to the tail regardless of frequency, which bounds the head's memory use in each task.
_MAX_HEAD_WORD_LENGTH = 64
_COUNT_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class HeadCounts:
    """The ``counts`` of the frequent ``words``, sent to every task, and the corpus's total token count ``n_words``."""

    words: pa.Array
    counts: np.ndarray
    n_words: int

    def log_frequencies(self, tokens: TokenizedTexts) -> tuple[np.ndarray, pa.Array]:
        """Return each token's log relative frequency, and each text's list of tokens missing from the head.

        Missing tokens are given a count of one here. Add the log of their tail count to get the exact value.
        """
        # Build the hash table on this batch's small vocabulary. Unmatched head words go to a spare last slot.
        counts = np.ones(len(tokens.distinct) + 1)
        counts[pc.index_in(self.words, tokens.distinct).fill_null(-1).to_numpy()] = (
            self.counts
        )
        log_counts = np.log(counts)[tokens.codes]
        is_missing = log_counts == 0
        missing_words = tokens.distinct.take(tokens.codes[is_missing])
        return (
            log_counts - np.log(max(self.n_words, 1)),
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(is_missing)[tokens.bounds], missing_words
            ),
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its count ``n``, pre-aggregated within tasks."""

    def count_partition(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _COUNT_SLICE_BYTES):
                tokens = split_words(batch["text"][row_slice], ALPHANUMERIC)
                yield pa.record_batch(
                    {"word": tokens.distinct, "n": np.bincount(tokens.codes)}
                )

    return (
        texts.mapInArrow(count_partition, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def split_by_frequency(
    counts: DataFrame, max_head_words: int
) -> tuple[HeadCounts, MaterializedTable]:
    """Split the materialized output of ``count_words`` into an in-memory head and a tail table of ``word`` and ``n``.

    The frequency cutoff never separates words with equal counts. Words that occur once are omitted from both.
    """
    # Four buckets per doubling of the count, so there are at most 256. Bucket 0 is never in the head.
    n = F.col("n")
    bucket = F.when(
        F.length("word") <= _MAX_HEAD_WORD_LENGTH, F.floor(4 * F.log2(n))
    ).otherwise(0)
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum(n)).collect(), reverse=True
    )
    buckets, n_distinct, n_tokens = np.array(histogram, np.int64).reshape(-1, 3).T
    is_head = bucket.isin(
        buckets[(buckets > 0) & (np.cumsum(n_distinct) <= max_head_words)].tolist()
    )
    head_table = counts.filter(is_head).toArrow()
    head = HeadCounts(
        head_table["word"].combine_chunks(),
        head_table["n"].to_numpy(),
        int(n_tokens.sum()),
    )
    return head, materialize_lookup(
        counts.filter(~is_head & (n > 1)).withColumn("load", n)
    )
