import hashlib
import random
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gazeframe.llm import queries
from gazeframe.llm.benchmark_shards import ShardedBenchmark
from gazeframe.llm.decontamination import MAX_AUTOMATON_BYTES, decontaminate
from gazeframe.llm.suffix_automaton import (
    SuffixAutomaton,
    OverlapThresholds,
    spans_to_mask,
)
from gazeframe.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import settings


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_contamination(texts, items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("length", "max_bytes"), [(10, MAX_AUTOMATON_BYTES), (7, 2_000)]
)
def test_matches_brute_force_with_many_partial_matches(spark, length, max_bytes):
    rng = random.Random(15)

    def random_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "b-", "é\n"]) for _ in range(n_words))

    items = [(i, random_text(rng.choice([6, 7, 9, 10, 11, 60]))) for i in range(50)]
    items += [
        (50, None),
        (51, "..."),
        (None, random_text(8)),
        items[0],
        (1, random_text(20)),
        (52, items[3][1]),
        (53, "one"),
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(rng.randrange(120)) for _ in range(200)]
        + [random_text(50_000)]
    )
    result = decontaminate(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        OverlapThresholds(length),
        max_bytes,
    )
    rows = collect_sorted(result)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        reference_contamination(texts, items, length)
    )
    assert all(row.clean_text == row.text for row in rows if not row.n_hit)


def test_removes_matched_spans_and_matches_created_by_removal(spark):
    benchmark = make_benchmark_df(
        spark, [(1, "one two three four five"), (2, "left right")]
    )
    docs = make_documents_df(
        spark, ["é😀: ONE, two three four! end", "so left one two three right on"]
    )
    first, second = collect_sorted(decontaminate(docs, benchmark, OverlapThresholds(3)))
    assert (first.clean_text, first.spans, first.longest_match) == (
        "é😀: ! end",
        [(4, 23)],
        4,
    )
    assert (second.clean_text, second.n_hit, second.item_ids) == ("so  on", 3, ["1"])


def test_sharded_run_matches_unsharded_and_scans_corpus_three_times(spark):
    rng = random.Random(20)
    rows_read = spark.sparkContext.accumulator(0)
    items = [
        (1, "in out"),
        (2, "left right"),
        (3, "up down"),
        *((i, generate_prose(rng, 30)) for i in range(4, 40)),
    ]
    texts = [
        "so up left in out right down on",
        *EDGE_CASE_TEXTS,
        *(f"{generate_prose(rng, 20)} {text}" for _, text in items),
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, items)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with settings(spark, NO_BROADCAST_CONF):
        sharded = collect_sorted(
            decontaminate(
                docs.mapInArrow(count_rows, docs.schema),
                benchmark,
                max_automaton_bytes=200,
            )
        )
    assert sharded == collect_sorted(decontaminate(docs, benchmark))
    assert sharded[0].clean_text == "so  on" and rows_read.value == 3 * len(texts)


def make_nested_match_text(depth):
    """Repeat each half of a benchmark item ``depth`` times, so that removing one match exposes the next."""
    return "before " + "a b c d e " * depth + "f g h i j " * depth + "after"


def test_nested_match_removal_takes_at_most_two_steps_per_word(monkeypatch):
    automaton = SuffixAutomaton(
        ["1"], pa.array(["a b c d e f g h i j"]), OverlapThresholds()
    )
    word_ids = automaton.word_ids(
        split_words(pa.array([make_nested_match_text(2_000)]), ALPHANUMERIC)
    )
    steps = []
    monkeypatch.setattr(
        automaton,
        "_step",
        lambda *args: steps.append(args) or SuffixAutomaton._step(automaton, *args),
    )
    removal_mask = automaton.close_seams(
        word_ids, spans_to_mask(automaton.scan(word_ids)["stretches"], len(word_ids))
    )
    assert np.flatnonzero(~removal_mask).tolist() == [0, 20_001] and len(
        steps
    ) <= 2 * len(word_ids)


@pytest.mark.parametrize("max_bytes", [MAX_AUTOMATON_BYTES, 20])
def test_job_count_does_not_grow_with_nesting_depth(spark, max_bytes):
    def count_jobs(depth):
        job_group = uuid.uuid4().hex
        docs = make_documents_df(spark, [make_nested_match_text(depth)])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            (row,) = decontaminate(
                docs, benchmark, max_automaton_bytes=max_bytes
            ).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (row.clean_text, row.n_hit) == ("before  after", 10)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    benchmark = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    assert count_jobs(2_000) <= count_jobs(2) + 1


def test_clean_text_is_uncontaminated_and_unaffected_by_sharding(spark):
    rng = random.Random(23)
    items = [
        (i, " ".join(rng.choices("abcde", k=rng.choice([3, 4, 4, 9]))))
        for i in range(30)
    ]
    docs = make_documents_df(
        spark,
        [" ".join(rng.choices("abcde", k=rng.randrange(200))) for _ in range(150)],
    )
    unsharded, sharded, single_pass = (
        [
            row.clean_text
            for row in collect_sorted(
                decontaminate(
                    docs, make_benchmark_df(spark, items), OverlapThresholds(4), *args
                )
            )
        ]
        for args in ([], [400], [MAX_AUTOMATON_BYTES, False])
    )
    assert unsharded == sharded and not any(
        n_hit for _, n_hit, _ in reference_contamination(unsharded, items, 4)
    )
    assert any(n_hit for _, n_hit, _ in reference_contamination(single_pass, items, 4))


def test_skewed_shard_is_scanned_in_blocks_and_clean_texts_are_not_routed(spark):
    benchmark = spark.createDataFrame(
        [("hot", "a leak"), ("cold", "never used")], "id string, text string"
    )
    shards = ShardedBenchmark(benchmark, 2, OverlapThresholds(), block_bytes=300)
    docs = make_documents_df(
        spark, [f"text {i} has {'a' if i % 4 else 'no'} leak" for i in range(60)]
    )
    routed = shards.route(docs.select(F.col("doc_id").alias("document"), "text"))
    actual = {
        doc_id: [tuple(match) for match in matches]
        for doc_id, matches in shards.scan(routed).collect()
    }
    assert actual == {
        i: [([[3, 5]], ["hot"], 2)] for i in range(60) if i % 4
    } and routed.count() == len(actual)


def test_short_item_matches_at_coverage_threshold(spark):
    docs = make_documents_df(spark, ["a b c x", "x b c d e"])
    benchmark = make_benchmark_df(spark, [(1, "a b c d e f g h")])
    assert [
        row.n_hit
        for row in collect_sorted(
            decontaminate(docs, benchmark, OverlapThresholds(10, coverage=0.5))
        )
    ] == [0, 4]


@pytest.mark.parametrize("max_bytes", [MAX_AUTOMATON_BYTES, 10])
def test_handles_duplicate_rows_column_collisions_and_empty_inputs(spark, max_bytes):
    docs = with_colliding_columns(
        make_documents_df(spark, ["a leak", "a leak"], doc_id=[None, None])
    )
    benchmark = with_colliding_columns(make_benchmark_df(spark, [(1, "leak")]))
    result = decontaminate(docs, benchmark, max_automaton_bytes=max_bytes)
    assert [row.clean_text for row in result.collect()] == ["a "] * 2
    assert_columns_preserved(result, "n_words", "spans", "clean_text")
    for empty_items in ([], [(1, "...")]):
        unchanged = decontaminate(
            docs, make_benchmark_df(spark, empty_items), max_automaton_bytes=max_bytes
        )
        assert [row.clean_text for row in unchanged.collect()] == ["a leak"] * 2
    assert (
        decontaminate(
            make_documents_df(spark, []), benchmark, max_automaton_bytes=max_bytes
        ).count()
        == 0
    )


def test_sample_corpus_matches_brute_force(spark, study, corpus):
    items = [(item["item_id"], item["text"]) for item in corpus["benchmark"]]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference_contamination(
            [doc["text"] for doc in corpus["documents"]], items
        )
    ]
    assert [
        row[1:6] for row in collect_sorted(queries.decontamination(spark, study))
    ] == expected
    assert any(row[-1] for row in expected)


def test_item_below_overlap_threshold_does_not_affect_longest_match():
    words = split_words(pa.array(["w x y z a b c"]), ALPHANUMERIC)
    for items in (["a b c"], ["a b c", "p q r s w x y z a b c d"]):
        automaton = SuffixAutomaton(items, pa.array(items), OverlapThresholds())
        assert automaton.scan(automaton.word_ids(words)) == {
            "stretches": [[4, 7]],
            "items": ["a b c"],
            "longest": 3,
        }
