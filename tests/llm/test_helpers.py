import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gazeframe.llm.batches import iter_slices, with_arrow_columns
from gazeframe.llm.columns import prefix_sums
from gazeframe.llm.components import connected_components
from gazeframe.llm.words import ALPHANUMERIC, SPACE_SEPARATED, split_words
from tests.llm.support import alphanumeric_words, ascii_lower, spaced_words


@given(st.lists(st.text("aB3 \n.é😀", max_size=12), min_size=2, max_size=6))
def test_split_words_on_sliced_array_matches_regex_reference(texts):
    for alphabet, reference_split in [
        (SPACE_SEPARATED, spaced_words),
        (ALPHANUMERIC, alphanumeric_words),
    ]:
        words = split_words(pa.array(texts)[1:], alphabet)
        actual = [
            words.distinct.take(codes).cast(pa.string())
            for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        assert [tokens.to_pylist() for tokens in actual] == [
            reference_split(ascii_lower(text)) for text in texts[1:]
        ]


def test_slices_cover_all_values_with_bounded_size():
    texts = pa.array(["x" * n for n in (0, 4, 4, 30, 0, 1, 9, 9)])
    chunks = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)
    assert not list(iter_slices(texts[:0]))


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    result = with_arrow_columns(
        invalid_df, [F.col("text")], lambda texts: [texts.to_pylist()], "echo string"
    )
    assert result.select("echo").first().echo == "a\ufffdb"


def test_prefix_sums_carry_across_blocks(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(n)),) for n in (1, 256, 257, 1000)], "items array<int>"
    )
    for items, totals in arrays_df.select(
        "items", prefix_sums(F.col("items"))
    ).collect():
        assert totals == list(accumulate(items))


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 164), 64)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (50, leaf) for leaf in range(20)
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(1, 20), 50], 0
    )
