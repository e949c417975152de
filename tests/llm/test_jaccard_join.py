import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazeframe.llm import jaccard_join, queries
from gazeframe.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gazeframe.llm.meetings import BlockLimits
from gazeframe.llm.parity_bitmaps import may_be_similar, with_bitmaps
from gazeframe.llm.set_skipping import BlockIndex, find_similar_sets
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_words,
    spaced_words,
    with_colliding_columns,
)
from tests.support import settings


def partners_of(sets, percent):
    matches = [set() for _ in sets]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            matches[i].add(j)
            matches[j].add(i)
    return matches


def reference_jaccard_clusters(texts, shingle_size=5, percent=80):
    words = [spaced_words(ascii_lower(text)) for text in texts]
    sets = [
        {
            " ".join(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    adjacency = partners_of(sets, percent)
    components = {}
    for root in range(len(sets)):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in components:
                components[node] = root
                frontier += adjacency[node]
    return [
        (i, len(sets[i]), components[i], len(adjacency[i])) for i in range(len(sets))
    ]


def generate_near_duplicates(rng, n_originals, n_texts):
    """Generate word lists by applying successive small edits to a few originals that share a common prefix."""
    common_prefix = generate_words(rng, 40)
    texts = [
        common_prefix + generate_words(rng, rng.choice([3, 8, 30, 150]))
        for _ in range(n_originals)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(4)] = generate_words(rng, rng.randrange(4))
        texts.append(words)
    return rng.sample(texts, n_texts)


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_set_skipping_finds_all_similar_pairs(percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(70), rng.randrange(1, 50))) for _ in range(12)]
    while len(sets) < 300:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(70), rng.randrange(3))) or {0}
        )
    index = BlockIndex(
        np.array([token for s in sets for token in s]), np.array([len(s) for s in sets])
    )
    actual = [
        (x, set(matches.tolist()))
        for x, matches in find_similar_sets(index, np.arange(300) % 3 > 0, percent)
    ]
    assert sorted(actual) == [
        (x, matches) for x, matches in enumerate(partners_of(sets, percent)) if x % 3
    ]


def test_near_duplicates_share_one_index_probe(monkeypatch):
    sets = [[*range(100), 100 + i] for i in range(50)]
    index = BlockIndex(np.concatenate(sets), np.full(50, 101))
    probed_ids = []
    probe = index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda x, percent: probed_ids.append(x) or probe(x, percent),
    )
    assert [
        len(matches) for _, matches in find_similar_sets(index, np.ones(50, bool), 80)
    ] == [49] * 50
    assert probed_ids == [0]


@pytest.mark.parametrize(
    ("similarity", "conf", "count_links"),
    [
        (SimilarityConfig(), {}, True),
        (
            SimilarityConfig(blocks=BlockLimits(n_sets=15, max_copies=0)),
            NO_BROADCAST_CONF,
            True,
        ),
        (SimilarityConfig(2, 60, BlockLimits(n_shingles=2000)), {}, True),
        (
            SimilarityConfig(blocks=BlockLimits(n_sets=5, n_mingling=2, max_copies=0)),
            NO_BROADCAST_CONF,
            False,
        ),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, conf, count_links):
    rng = random.Random(12)
    texts = (
        [" ".join(words) for words in generate_near_duplicates(rng, 25, 400)]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a\nB", "a b c"]
    )
    long_text = generate_words(rng, 60_000)
    texts += [" ".join(long_text), " ".join(long_text[:50_000])]
    with settings(spark, conf):
        rows = collect_sorted(
            find_near_duplicate_groups(
                make_documents_df(spark, texts), similarity, count_links=count_links
            )
        )
    assert rows == [
        row[: 3 + count_links]
        for row in reference_jaccard_clusters(
            texts, similarity.shingle_words, similarity.percent
        )
    ]


def test_shuffle_volume_grows_roughly_linearly_with_near_duplicates(spark, monkeypatch):
    """Cover mutually similar texts, a cluster just too dissimilar to join them, and texts linked via their original."""
    shuffled_counts = []
    original_forests = jaccard_join._forests

    def forests_spy(assignments, *args):
        shuffled_counts[-1] += assignments.count()
        return original_forests(assignments, *args)

    monkeypatch.setattr(jaccard_join, "_forests", forests_spy)
    rng = random.Random(23)
    article = generate_words(rng, 104)
    other_article = generate_words(rng, 104)
    originals = [
        (article, 1),
        (article[:90] + generate_words(rng, 14), 1),
        (other_article, 2),
    ]
    for n_copies in (2_000, 8_000):
        texts = [" ".join(words) for words, _ in originals]
        for i in range(3, n_copies):
            words, n_edits = originals[i % 3]
            edit_positions = rng.sample(range(85), n_edits)
            texts.append(
                " ".join(
                    f"edit{i}" if pos in edit_positions else word
                    for pos, word in enumerate(words)
                )
            )
        shuffled_counts.append(0)
        rows = collect_sorted(
            find_near_duplicate_groups(make_documents_df(spark, texts))
        )
        assert [row.component_id for row in rows] == [i % 3 for i in range(n_copies)]
    assert (
        shuffled_counts[1] <= 5 * shuffled_counts[0] and shuffled_counts[1] <= 4 * 8_000
    )


def test_bitmap_filter_prunes_unrelated_sets_and_keeps_similar_sets(spark):
    rng = np.random.default_rng(19)
    sets = []
    for n in range(15, 600, 7):
        hashes, unrelated_hashes = rng.integers(-(2**63), 2**63, (2, 5 * n)).tolist()
        sets += [
            (n, "whole", hashes),
            (n, "most", hashes[: 4 * n]),
            (n, "other", unrelated_hashes),
        ]
    bitmaps_df = with_bitmaps(
        spark.createDataFrame(sets, "n int, kind string, hashes array<long>"), "hashes"
    )
    sketches = bitmaps_df.selectExpr(
        "n", "kind", "struct(size(hashes) AS size, bitmap, folded) AS sketch"
    )
    pivoted = (
        sketches.groupBy("n")
        .pivot("kind", ["whole", "most", "other"])
        .agg(F.first("sketch"))
    )
    result = pivoted.select(
        may_be_similar(pivoted.most, pivoted.whole, 80),
        may_be_similar(pivoted.other, pivoted.whole, 80),
    )
    assert set(result.collect()) == {(True, False)}


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(blocks=BlockLimits(max_copies=0))],
)
def test_similarity_threshold_is_inclusive_at_every_set_size(spark, similarity):
    rng = random.Random(13)
    texts = []
    for n in range(1, 60):
        words = generate_words(rng, 5 * n + 5)
        texts += [" ".join(words[: size + 4]) for size in (4 * n, 5 * n + n % 2)]
    rows = collect_sorted(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), similarity, count_links=True
        )
    )
    assert [row.n_links for row in rows[::2]] == [1 - n % 2 for n in range(1, 60)]


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    text = " ".join(generate_words(random.Random(14), 30))
    docs = make_documents_df(
        spark,
        [text, text, "other", f"{text} more", text, None],
        doc_id=[-3, -3, -3, 7, None, 9],
    )
    docs = with_colliding_columns(docs)
    assert collect_sorted(find_near_duplicate_groups(docs, count_links=True)) == [
        (-3, 26, -3, 1),
        (7, 27, -3, 1),
        (9, 0, 9, 0),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert [(row.doc_id, row.text) for row in collect_sorted(deduplicated)] == [
        (-3, text),
        (9, None),
        (None, text),
    ]
    assert_columns_preserved(deduplicated)
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, study, corpus):
    expected = reference_jaccard_clusters([doc["text"] for doc in corpus["documents"]])
    assert collect_sorted(queries.jaccard_join(spark, study)) == [
        row[:3] for row in expected
    ]
