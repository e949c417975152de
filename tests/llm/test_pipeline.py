import random

import pytest

import corpus_pipeline
from gazeframe.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)

RNG = random.Random(18)
ITEM, ARTICLE, REPORT, BEFORE, AFTER = (
    generate_prose(RNG, n) for n in (24, 120, 120, 60, 60)
)
PAGES = [generate_prose(RNG, 60) for _ in range(5)]

# (input text, source, expected text or None if dropped). The insults are synthetic test data.
CASES = [
    (f"{generate_prose(RNG, 40)} You 1d10t, you worthless m0ron.", "a", None),
    (f"Site menu\n{PAGES[0]}", "a", f"Site menu\n{PAGES[0]}"),
    *(
        (f"Site menu\n{page}", site, page)
        for page, site in zip(PAGES[1:], "bcde", strict=True)
    ),
    (ARTICLE, "a", ARTICLE),
    *((ARTICLE, site, None) for site in "bcde"),
    (REPORT, "a", REPORT),
    (f"{REPORT} Reposted.", None, None),
    (f"{BEFORE} {ITEM} {AFTER}", "a", f"{BEFORE} . {AFTER}"),
    (f"Quiz: {ITEM}", "a", None),
]


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_cleans_known_cases_and_preserves_edge_case_rows(spark, side_tables):
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(RNG, 50_000)]
    texts, sources, expected_texts = zip(
        *CASES, *((text, None, text) for text in edge_cases), strict=True
    )
    original = make_documents_df(spark, texts, source=sources, lang=[None] * len(texts))
    null_id_docs = make_documents_df(spark, ["no id"], doc_id=[None])
    docs = input_docs = with_colliding_columns(
        original.union(original.filter("doc_id = 2")).union(null_id_docs)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, side_tables))
        assert docs.dtypes == input_docs.dtypes
    expected = [
        (i, text) for i, text in enumerate(expected_texts) if text or i >= len(CASES)
    ] + [(None, "no id")]
    assert [(row.doc_id, row.text) for row in collect_sorted(docs)] == expected
    assert all(row.n_chars == len(row.text or "") for row in docs.collect())
    assert_columns_preserved(docs)

    tokens = collect_sorted(corpus_pipeline.tokenize(spark, docs, side_tables))
    assert [(row.doc_id, row.n_tokens > 0) for row in tokens] == [
        (i, bool((t or "").strip())) for i, t in expected
    ]
    assert tokens[-1].decoded == "no</w> id</w>"


def test_removes_cross_site_near_duplicates_and_keeps_short_unique_pages(
    spark, side_tables
):
    rng = random.Random(24)
    paragraphs = [generate_prose(rng, 40) for _ in range(12)]
    near_duplicates = [
        "\n".join(
            f"Edited {p}" if i == edit_index else p for i, p in enumerate(paragraphs, 1)
        )
        for edit_index in range(10)
    ]
    short_texts = [generate_prose(rng, 25) for _ in range(10)]
    footer = generate_prose(rng, 120)
    docs = make_documents_df(
        spark,
        near_duplicates + [f"{text}\n{footer}" for text in short_texts],
        source=list("abcdefghij") * 2,
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, side_tables))
    assert [row.text for row in collect_sorted(docs)] == [
        near_duplicates[0],
        f"{short_texts[0]}\n{footer}",
        *short_texts[1:],
    ]
    tokens = collect_sorted(
        corpus_pipeline.tokenize(spark, docs.union(docs), side_tables)
    )
    assert len(tokens) == 22 and tokens[::2] == tokens[1::2]


def test_empty_corpus_returns_empty_result(spark, side_tables):
    make_documents_df(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).count() == 0
