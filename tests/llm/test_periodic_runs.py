import random
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gazeframe.llm.periodic_runs import remove_periodic_runs, find_periodic_runs
from gazeframe.llm.suffix_array import (
    SuffixArray,
    find_branching_squares,
    find_maximal_runs,
)
from tests.llm.plain_versions import collapsed, find_reference_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_words,
    spaced_words,
    with_colliding_columns,
)

SYMBOL_LISTS = st.lists(st.integers(2, 4), max_size=60)


@given(SYMBOL_LISTS)
def test_suffix_array_lcp_and_branching_squares_match_brute_force(symbols):
    text = [0, *symbols, 1]
    index = SuffixArray(np.array(text))
    order = sorted(range(len(text)), key=lambda i: text[i:])

    def common_prefix_length(left, right):
        return len(commonprefix([text[left:], text[right:]]))

    assert index.order.tolist() == order and index.rank[order].tolist() == list(
        range(len(text))
    )
    assert index.lcp.tolist() == [0, *map(common_prefix_length, order, order[1:]), 0]
    actual = [
        square
        for starts, periods in find_branching_squares(index)
        for square in zip(starts, periods, strict=True)
    ]
    expected = [
        (i, period)
        for i in range(len(text))
        for period in range(1, len(text) - i)
        if common_prefix_length(i, i + period) == period
    ]
    assert sorted(actual) == expected


@given(st.lists(SYMBOL_LISTS, min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
def test_runs_match_brute_force_and_respect_document_boundaries(texts, min_words):
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [
        [offset + start, *rest]
        for text, offset in zip(texts, bounds)
        for start, *rest in find_reference_runs(text, min_words)
    ]
    assert (
        find_maximal_runs(
            np.array(sum(texts, []), np.int32), bounds, min_words
        ).T.tolist()
        == expected
    )


def test_detects_and_collapses_nested_runs(spark):
    verse = "la la la la sing"
    (row,) = find_periodic_runs(
        make_documents_df(spark, [f"Now {verse}\n{verse}\t {verse} La end"]),
        min_words=4,
    ).collect()
    assert row.runs == [(1, 4, 1), (1, 15, 5), (6, 4, 1), (11, 4, 1)]
    assert (row.n_words, row.n_dropped, row.collapsed) == (18, 13, "Now la sing La end")


def test_handles_edge_case_rows_and_highly_repetitive_text(spark):
    previous, fibonacci = ["a"], ["a", "é"]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [*EDGE_CASE_TEXTS, " ".join(fibonacci), "x " * 11, "x " * 12] * 2
    result = find_periodic_runs(
        with_colliding_columns(
            make_documents_df(spark, texts, doc_id=[*range(len(texts) - 1), None])
        )
    )
    for row, words in zip(
        collect_sorted(result), map(spaced_words, texts), strict=True
    ):
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            find_reference_runs(words),
            collapsed(words, find_reference_runs(words)),
        )
    assert_columns_preserved(result, "n_words")
    assert find_periodic_runs(make_documents_df(spark, [])).count() == 0


def test_detects_short_and_long_periods_in_large_documents(spark):
    passage = generate_words(random.Random(31), 40_000)
    rows = collect_sorted(
        find_periodic_runs(
            make_documents_df(
                spark, ["no " * 200_000, " ".join(["Once", *passage, *passage, "end"])]
            )
        )
    )
    assert [row.runs for row in rows] == [[(0, 200_000, 1)], [(1, 80_000, 40_000)]]
    assert [row.collapsed for row in rows] == [
        "no",
        " ".join(["Once", *passage, "end"]),
    ]


def test_removal_preserves_whitespace_and_accepts_clean_text_column(spark):
    texts = ["Été\n\n  ha ha\tha ha\n\n- end 😀 😀 😀 😀 ", "no\n\nloop"]
    docs = make_documents_df(spark, texts).withColumnRenamed("text", "clean_text")
    rows = collect_sorted(
        remove_periodic_runs(docs, min_words=4, text_column="clean_text")
    )
    assert [row.clean_text for row in rows] == [
        "Été\n\n  ha\n\n- end 😀 ",
        "no\n\nloop",
    ]
    assert [row.spans for row in rows] == [[(9, 18), (27, 33)], []]


def test_removal_collapses_runs_and_preserves_text_outside_spans(spark):
    rng = random.Random(32)
    random_texts = [
        "".join(rng.choice("aé") + rng.choice([" ", "\n\n", "\t "]) for _ in range(n))
        for n in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, random_texts[-1]]
    cleaned = remove_periodic_runs(
        with_colliding_columns(make_documents_df(spark, [*texts, "no " * 200_000])),
        min_words=5,
    )
    *rows, longest = collect_sorted(cleaned)
    for row, text in zip(rows, texts, strict=True):
        removed_offsets = {i for start, end in row.spans for i in range(start, end)}
        assert row.clean_text == (
            text
            and "".join(char for i, char in enumerate(text) if i not in removed_offsets)
        )
        assert " ".join(spaced_words(row.clean_text)) == collapsed(
            spaced_words(text), find_reference_runs(spaced_words(text), 5)
        )
    assert longest.clean_text == "no "
    assert_columns_preserved(cleaned, "clean_text", "spans")
    assert remove_periodic_runs(make_documents_df(spark, [])).count() == 0
