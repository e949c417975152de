import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from gazeframe.llm import queries
from gazeframe.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from gazeframe.llm.shard_training import TrainingConfig
from gazeframe.llm.window_network import AdagradTrainer, init_network, compute_log_lifts
from gazeframe.llm.word_counts import count_words
from gazeframe.llm.words import ALPHANUMERIC, split_words
from gazeframe.sources.scratch import materialize
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_words,
    with_colliding_columns,
)
from tests.support import settings


@pytest.fixture
def network():
    initial_network = init_network(n_pieces=500, width=4, n_hidden=5, reach=2, seed=1)
    return initial_network._replace(pieces=20 * initial_network.pieces)


def encode_texts(network, texts):
    return network.spell_texts(split_words(pa.array(texts), ALPHANUMERIC))


def reference_log_likelihoods(network, corpus, texts):
    """Yield each text's log-likelihood, scoring one word at a time and normalizing over the full vocabulary."""
    counts = Counter(word for text in corpus for word in alphanumeric_words(text))

    @cache
    def embed(word):
        piece_ids = (
            network.spell(pa.array([word.encode()]))[:, 0] if word else [0, 0, 0]
        )
        return network.pieces[piece_ids].sum(axis=0, dtype=float)

    vocab_embeddings = np.array([[*embed(word), 1] for word in counts])
    vocab_counts = np.array(list(counts.values()))
    for words in map(alphanumeric_words, texts):
        padded, log_likelihood = [None, None, *words, None, None], 0.0
        for i, word in enumerate(words):
            context = np.concatenate(
                [embed(padded[i + offset]) for offset in (0, 1, 3, 4)]
            )[:, None]
            hidden = np.tanh(network.window @ context + network.hidden_bias)
            query = (network.output @ hidden + network.output_bias)[:, 0]
            score = max(counts[word], 1) * (1 + (query @ [*embed(word), 1]) ** 2)
            log_likelihood += math.log(
                score / (vocab_counts @ (1 + (vocab_embeddings @ query) ** 2))
            )
        yield log_likelihood


def batched_log_probabilities(network, corpus, texts):
    """Return each word's log-probability using batched inference."""
    corpus_tokens = [word for text in corpus for word in alphanumeric_words(text)]
    moments = network.summed_moments(
        pa.array(corpus_tokens).cast(pa.binary()), 1 / len(corpus_tokens)
    )
    counts = Counter(corpus_tokens)
    frequencies = [
        counts[word] / len(corpus_tokens)
        for text in texts
        for word in alphanumeric_words(text)
    ]
    return compute_log_lifts(network, moments, encode_texts(network, texts)) + np.log(
        frequencies
    )


def test_batched_scores_match_per_token_reference(network):
    rng = random.Random(2)
    words = [word[: rng.randint(1, 8)] for word in generate_words(rng, 300)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 0, 3, 5000, 7)]
    actual = np.split(batched_log_probabilities(network, texts, texts), [1, 1, 4, 5004])
    assert [log_probs.sum() for log_probs in actual] == pytest.approx(
        list(reference_log_likelihoods(network, texts, texts)), rel=1e-6
    )


def test_probabilities_at_masked_position_sum_to_one(network):
    rng = random.Random(4)
    corpus = [" ".join(rng.choices(generate_words(rng, 20_000), k=50_000))]
    first, second, *vocabulary = sorted(set(corpus[0].split()))
    texts = [
        f"{first} {second} {masked} {second} {first}"
        for masked in [first, second, *vocabulary]
    ]
    assert np.exp(
        batched_log_probabilities(network, corpus, texts)[2::5]
    ).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("place", [0, 1])
def test_left_or_right_context_alone_predicts_held_out_token(place):
    pairs = [
        f"left{i} right{i}" for i in np.random.default_rng(3).integers(0, 4, 200_000)
    ]
    trainer = AdagradTrainer.starting_from(
        init_network(n_pieces=500, width=12, n_hidden=16, reach=2, seed=1)
    )
    for epoch in range(2):
        trainer.learn(encode_texts(trainer.network, pairs[100:]), rate=0.15, seed=epoch)
    assert (
        np.exp(
            batched_log_probabilities(trainer.network, pairs[100:], pairs[:100])[
                place::2
            ]
        ).min()
        > 0.8
    )


def test_shuffling_held_out_text_increases_perplexity(spark):
    rng = random.Random(16)
    words = generate_words(rng, 40)

    def generate_random_walk():
        position = rng.randrange(40)
        return [
            words[position := (position + rng.choice([1, 2])) % 40] for _ in range(200)
        ]

    docs = make_documents_df(
        spark, [" ".join(generate_random_walk()) for _ in range(1500)]
    )
    model = train_masked_model(
        docs, TrainingConfig(shard_bytes=500_000, growth=2, n_epochs=2)
    )
    held_out = [generate_random_walk() for _ in range(10)]
    texts = [
        " ".join(tokens)
        for text in held_out
        for tokens in (text, rng.sample(text, 200))
    ]
    perplexities = [
        row.pseudo_perplexity
        for row in collect_sorted(
            score_pseudo_likelihood(make_documents_df(spark, texts), model)
        )
    ]
    assert max(perplexities[::2]) < 8 and min(perplexities[1::2]) > 40


def test_learns_word_order_with_large_vocabulary_of_equal_length_words(spark):
    words = sorted(set(generate_words(random.Random(20), 6000)))
    model = train_masked_model(make_documents_df(spark, [" ".join(words)] * 90))
    last_words = words[-200:]
    texts = [" ".join(last_words), " ".join(random.Random(21).sample(last_words, 200))]
    in_order, shuffled = collect_sorted(
        score_pseudo_likelihood(make_documents_df(spark, texts), model)
    )
    assert in_order.pseudo_perplexity < shuffled.pseudo_perplexity / 2


def test_model_and_scores_are_independent_of_partitioning(spark, corpus):
    docs = make_documents_df(spark, [doc["text"] for doc in corpus["documents"][:300]])
    docs, config = docs.union(docs.filter("doc_id < 20")), TrainingConfig(
        shard_bytes=60_000, growth=10
    )
    baseline, *other_models = (
        train_masked_model(materialize(docs.repartition(n)), config)
        for n in (1, 32, 211)
    )
    for model in other_models:
        assert all(map(np.array_equal, baseline.network, model.network))
        assert model.moments == pytest.approx(baseline.moments, rel=1e-6)
    single_partition, multi_partition = (
        collect_sorted(score_pseudo_likelihood(docs.repartition(n), baseline))
        for n in (1, 32)
    )
    assert [row.log_likelihood for row in multi_partition] == pytest.approx(
        [row.log_likelihood for row in single_partition], rel=1e-6
    )


def test_subword_features_distinguish_words_seen_once(spark):
    rng = random.Random(22)
    subjects, verbs = (
        [word + suffix for word in generate_words(rng, 60_000)]
        for suffix in ("ion", "ate")
    )
    sentences = [
        f"the {subject} will {verb} it"
        for subject, verb in zip(subjects, verbs, strict=True)
    ]
    model = train_masked_model(
        make_documents_df(spark, [" ".join(sentences[i::300]) for i in range(300)])
    )
    texts = [sentences[0], f"the {verbs[0]} will {subjects[0]} it"]
    original, swapped = collect_sorted(
        score_pseudo_likelihood(make_documents_df(spark, texts), model)
    )
    assert original.log_likelihood > swapped.log_likelihood + 5


def test_training_covers_all_shards_in_few_rounds():
    assert TrainingConfig(growth=4).rounds(30) == [
        range(0, 1),
        range(1, 5),
        range(5, 21),
        range(21, 30),
    ]
    assert (
        len(TrainingConfig().rounds(10**7)) == 10 and TrainingConfig().rounds(0) == []
    )


@pytest.mark.parametrize(
    ("max_held_words", "conf"), [(10_000, {}), (40, {}), (0, NO_BROADCAST_CONF)]
)
def test_scores_match_reference_for_any_in_memory_vocabulary_size(
    spark, max_held_words, conf
):
    rng = random.Random(19)
    words = [
        "y" * 100,
        *(word[: rng.randint(3, 8)] for word in generate_words(rng, 900)),
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    corpus = EDGE_CASE_TEXTS + [
        " ".join(rng.choices(words, weights, k=80)) for _ in range(60)
    ]
    texts = [*corpus, "neverseen words", corpus[-1], corpus[-1]]
    ids = [*range(len(texts) - 2), None, None]
    with settings(spark, conf):
        model = train_masked_model(
            make_documents_df(spark, corpus),
            TrainingConfig(max_held_words=max_held_words),
        )
        rows = collect_sorted(
            score_pseudo_likelihood(make_documents_df(spark, texts, doc_id=ids), model)
        )
    assert len(model.held.words) <= max_held_words and model.tail.n_rows
    assert [row.log_likelihood for row in rows] == pytest.approx(
        list(reference_log_likelihoods(model.network, corpus, texts)), 1e-5
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(random.Random(17), 50_000)),
        "x" * 9000,
    ] * 2
    docs = with_colliding_columns(make_documents_df(spark, texts))
    counts = {
        word.decode(): n
        for word, n in count_words(docs.select("text").dropna()).collect()
    }
    assert counts == Counter(
        word for text in texts for word in alphanumeric_words(text)
    )
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    rows = collect_sorted(scored)
    assert [row.n_tokens for row in rows] == [
        len(alphanumeric_words(text)) for text in texts
    ]
    for row, duplicate in zip(rows, rows[len(rows) // 2 :]):
        assert row.log_likelihood == pytest.approx(duplicate.log_likelihood, rel=1e-5)
        assert (
            -math.inf < row.log_likelihood < 0
            if row.n_tokens
            else row[-2:] == (0, None)
        )
    assert_columns_preserved(scored, "n_tokens")


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert score_pseudo_likelihood(docs, train_masked_model(docs)).count() == 0


def test_scores_every_word_in_sample_corpus(spark, study, corpus):
    rows = collect_sorted(queries.lm_scores(spark, study))
    assert [row.n_tokens for row in rows] == [
        len(alphanumeric_words(doc["text"])) for doc in corpus["documents"]
    ]
    assert all(
        row.pseudo_perplexity
        == pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
        for row in rows
    )
