import random
from collections import defaultdict

import pytest

from gazeframe.llm import queries
from gazeframe.llm.line_dedup import find_boilerplate, hash_lines, remove_boilerplate
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import settings


def reference_line_dedup(rows, min_sites, keep_first=False):
    sites_by_line = defaultdict(set)
    first_doc_ids = {}
    for row in rows:
        for line in filter(
            None, (line.strip(" \t\v\f\r") for line in (row["text"] or "").split("\n"))
        ):
            sites_by_line[line] |= {row["source"]} - {None}
            first_doc_ids.setdefault(line, row["doc_id"])

    def should_keep(line, row):
        return len(sites_by_line[line]) < min_sites or (
            keep_first and first_doc_ids[line] == row["doc_id"]
        )

    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(line.strip(" \t\v\f\r"), row)
        ]
        yield row["text"] and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("keep_first", "conf"), [(False, {}), (True, NO_BROADCAST_CONF)]
)
def test_matches_brute_force(spark, keep_first, conf):
    rng = random.Random(7)

    def generate_line():
        return rng.choice(
            ["", " ", f"line {int(rng.paretovariate(0.4))}"]
        ) + rng.choice(["", "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 20)))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {i % 1000}" for i in range(60_000))]
    docs = make_documents_df(
        spark,
        texts,
        source=[rng.choice([None, "", "hot", "hot", *"abcdefg"]) for _ in texts],
    )
    with settings(spark, conf):
        cleaned = remove_boilerplate(docs, min_sites=4, keep_first=keep_first)
        assert [(row.text, row.n_lines_removed) for row in collect_sorted(cleaned)] == [
            *reference_line_dedup(collect_sorted(docs), 4, keep_first)
        ]
    assert_no_python_udfs(cleaned)


def test_uses_approximate_counts_only_far_from_threshold(spark):
    site_counts = [20, *range(190, 210), 600]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(600)
    ]
    lines = hash_lines(
        make_documents_df(spark, texts, source=[str(site) for site in range(600)])
    )
    boilerplate = {
        row.load: row
        for row in find_boilerplate(lines, min_sites=200, sketch_bits=7).collect()
    }
    assert sorted(boilerplate) == [*range(200, 210), 600]
    assert all(
        boilerplate[n].is_exact and boilerplate[n].n_sites == n for n in range(200, 210)
    )
    assert not boilerplate[600].is_exact


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    texts = ["menu\na", "menu\na", "b\nmenu", "menu", "menu\nc"]
    docs = with_colliding_columns(
        make_documents_df(
            spark, texts, doc_id=[1, 1, 1, None, None], source=list("xxxyz")
        )
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert sorted(row.text for row in cleaned.collect()) == ["", "a", "a", "b", "c"]
    assert cleaned.columns == [*docs.columns, "n_lines_removed"]
    assert_columns_preserved(cleaned)
    assert remove_boilerplate(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, study, corpus):
    cleaned = [
        (row.text, row.n_lines_removed)
        for row in collect_sorted(queries.line_dedup(spark, study))
    ]
    assert cleaned == list(reference_line_dedup(corpus["documents"], 5))


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_drops_near_duplicate_remnants_and_keeps_unique_text(spark, conf):
    rng = random.Random(26)
    shared = generate_prose(rng, 100)
    body = generate_prose(rng, 300)
    unique_text = generate_prose(rng, 20)
    near_duplicates = (
        f"{shared}\n{edit} {body}" for edit in ("Update:", generate_prose(rng, 150))
    )
    texts = [
        f"{shared}\n{body}",
        *near_duplicates,
        shared,
        f"{shared}\n{unique_text}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, texts, source=list(map(str, range(len(texts)))))
    )
    with settings(spark, conf):
        cleaned = remove_boilerplate(
            docs.union(docs), keep_first=True, drop_remnants=True
        )
        assert [row.text for row in collect_sorted(cleaned)] == [
            text for text in (texts[0], unique_text, *EDGE_CASE_TEXTS) for _ in range(2)
        ]
    assert cleaned.columns == [*docs.columns, "n_lines_removed"]
