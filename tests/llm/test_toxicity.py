"""Tests for toxicity scoring. All insults, plain or obfuscated, are synthetic test data and target no one."""

import itertools
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from gazeframe.llm import queries
from gazeframe.llm.lexicon_learning import learn_lexicon
from gazeframe.llm.toxicity import Lexicon, TermMatcher, normalize_text, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("1D10T", " idiot "),
        ("іdіοt", " idiot "),
        ("ｍｏ\u200bｒｏｎ", " moron "),
        ("$tup!d l0$3r", " stupid loser "),
        ("stupid!! trash$$$", " stupid trash "),
        ("!scum, in 1750", " scum in 1750 "),
        ("Déjà_vu", " déjà vu "),
        ("", " "),
    ],
)
def test_normalization_reverses_obfuscation_and_preserves_other_words(text, folded):
    assert normalize_text(text) == folded


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("trash trash, trashy", [0, 0]),
        ("a trash can full of trash", [0]),
        ("trash trash can", [0]),
        ("moronic oxymoron", [1]),
        ("Shut\nup!", [2]),
    ],
)
def test_terms_match_at_word_boundaries_outside_exceptions(text, found):
    assert (
        TermMatcher(["trash", "moron*", "shut up"], ["trash can"]).find(
            normalize_text(text)
        )
        == found
    )


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("1oser", "loser*"),
        ("Ioser", "loser*"),
        ("ki11 yourself", "kill yourself"),
        ("worth1ess", "worthless"),
        ("1mbec11e", "imbecile*"),
        ("dum8", "dumb"),
        ("dis9usting", "disgusting"),
        ("MΟRΟΝ", "moron*"),
        ("ТRАSН", "trash"),
    ],
)
def test_obfuscated_term_matches_lexicon_entry(text, term):
    terms = list(Lexicon().weights)
    assert TermMatcher(terms, Lexicon().exceptions).find(
        normalize_text(f"you {text}, you")
    ) == [terms.index(term)]


def find_reference_terms(text, lexicon):
    """Return all term occurrences outside exception phrases using a brute-force substring scan."""

    def find_spans(phrase):
        normalized_phrase = normalize_text(phrase).replace("l", "i").strip()
        pattern = f" {normalized_phrase}" + ("" if phrase.endswith("*") else " ")
        return [
            range(i + 1, i + 1 + len(normalized_phrase))
            for i in range(len(normalized_text))
            if normalized_text.startswith(pattern, i)
        ]

    normalized_text = normalize_text(text or "").replace("l", "i")
    exception_offsets = {
        i for phrase in lexicon.exceptions for span in find_spans(phrase) for i in span
    }
    return [
        term
        for term in lexicon.weights
        for span in find_spans(term)
        if not set(span) <= exception_offsets
    ]


def test_scores_match_reference_substring_scan(spark, corpus):
    rng, lexicon = random.Random(21), Lexicon()
    fragments = [
        phrase.rstrip("*") for phrase in (*lexicon.weights, *lexicon.exceptions)
    ] + ["1oser", "can", "up", "ic"]
    random_texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", ", ", "", "\n"]) for _ in range(n)
        )
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(doc["text"] for doc in corpus["documents"] if doc["n_chars"] < 600),
    ]
    for row, text in zip(
        collect_sorted(score_toxicity(make_documents_df(spark, texts))),
        texts,
        strict=True,
    ):
        expected_terms = find_reference_terms(text, lexicon)
        n_words = len(normalize_text(text or "").split())
        logit = (
            -4
            + sum(lexicon.weights[term] for term in expected_terms)
            * (200 / (n_words + 100)) ** 0.75
        )
        assert (row.n_toxic_terms, row.toxic_terms) == (
            len(expected_terms),
            sorted(set(expected_terms)),
        )
        assert row.toxicity == pytest.approx(1 / (1 + math.exp(-logit)))


def test_score_uses_length_normalized_sum_of_weights(spark):
    lexicon = Lexicon({"idiot": 3.0, "scum*": 2.0}, exceptions=[], bias=-4.0)
    lengths = [10, 100, 200_000]
    texts = ["word " * (n - 3) + "1diot SCUMBAG idiot" for n in lengths]
    rows = collect_sorted(score_toxicity(make_documents_df(spark, texts), lexicon))
    logits = [-4 + 8 * (200 / (n + 100)) ** lexicon.length_power for n in lengths]
    assert [row.toxicity for row in rows] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )
    assert {(row.n_toxic_terms, *row.toxic_terms) for row in rows} == {
        (3, "idiot", "scum*")
    }


def test_handles_edge_case_rows(spark):
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    scored = score_toxicity(docs.union(docs))
    assert [row.toxicity for row in scored.collect()] == pytest.approx(
        [1 / (1 + math.exp(4))] * 2 * len(EDGE_CASE_TEXTS)
    )
    assert_columns_preserved(scored, "toxicity")
    assert score_toxicity(make_documents_df(spark, []), Lexicon({}, [])).count() == 0


def test_learns_stem_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(6)
    toxic_texts = [
        f"{generate_prose(rng, 40)} wuqx{rng.choice('aeiou')} {generate_prose(rng, 40)} wuqxy{i} end"
        for i in range(25)
    ]
    texts = (
        toxic_texts
        + [toxic_texts[0]] * 30
        + [generate_prose(rng, 80) for _ in range(150)]
    )
    labels = spark.createDataFrame(
        [(i, int(i < 55)) for i in range(len(texts))], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(make_documents_df(spark, texts), labels)
    learned_terms = lexicon.weights.keys() - Lexicon().weights.keys()
    assert learned_terms and all(term.startswith("wuq") for term in learned_terms)
    unseen_docs = make_documents_df(
        spark,
        [
            f"{generate_prose(rng, 80)} wuqxing wuqxed",
            f"{generate_prose(rng, 80)} idiot moron",
            generate_prose(rng, 80),
        ],
    )
    assert [
        row.toxicity >= 0.5
        for row in collect_sorted(score_toxicity(unseen_docs, lexicon))
    ] == [True, True, False]


def test_learned_term_count_is_not_capped(spark):
    rng = random.Random(22)
    injected_terms = [
        "".join(letters) for letters in itertools.product("bcdfghjkmnp", repeat=3)
    ]
    texts = [
        f"{generate_prose(rng, 6)} {term} {generate_prose(rng, 6)}"
        for term in injected_terms
        for _ in range(4)
    ]
    texts += [generate_prose(rng, 40) for _ in range(3_000)]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {4 * len(injected_terms)}) AS toxic"
    )
    learned_weights = learn_lexicon(make_documents_df(spark, texts), labels).weights
    assert len(injected_terms) > 1_000 and set(injected_terms) <= {
        term.rstrip("*") for term in learned_weights
    }


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 1), (0, None), (99, 1)], [(0, 1), (0, 0), (1, 0)], [(4, 0), (5, 0)]],
)
def test_edge_case_labels_add_no_terms(spark, labels):
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    lexicon = learn_lexicon(
        docs,
        with_colliding_columns(spark.createDataFrame(labels, "doc_id long, toxic int")),
    )
    assert lexicon.weights == Lexicon().weights


def test_predicts_held_out_labels_without_leakage(spark, study, corpus, tmp_path):
    scores = collect_sorted(queries.toxicity_scores(spark, study))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    predicted = {row.doc_id: row.predicted for row in scores if row.held_out}
    pairs = [
        (label["toxic"], predicted[label["doc_id"]])
        for label in corpus["labels"]
        if label["doc_id"] in predicted
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.75

    queries.read_table(spark, study, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read_table(spark, study, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted(queries.toxicity_scores(spark, str(tmp_path))) == scores
