import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gazeframe.llm import bpe, queries
from gazeframe.llm.bpe_trie import PrefixEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    with_colliding_columns,
)

# Synthetic edge cases for normalisation and pre-tokenisation.
TRICKY_TEXTS = [
    "It's THEY'RE 'sup ''ll 2024 ½ İstanbul ΟΔΟΣ straße ǅ Å é",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> <|endoftext|≯",
    "a" * 5001 + " " + "ab" * 40_000 + " " + "!" * 777,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_with_library(tokenizer, texts):
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_rank_based_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 40:
        left, right = (
            min(rng.randrange(len(tokens)) for _ in range(3)) for _ in range(2)
        )
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    merged_ids = {(left, right): token for left, right, token in merges}

    def encode_by_rank(word):
        ids = [tokens.index(symbol) for symbol in word]
        while candidates := [
            (merged_ids[pair], i)
            for i, pair in enumerate(zip(ids, ids[1:]))
            if pair in merged_ids
        ]:
            token, i = min(candidates)
            ids[i : i + 2] = [token]
        return ids

    words = {"".join(rng.choices("aabc", k=rng.randrange(1, 14))) for _ in range(600)}
    assert dict(PrefixEncoder(dict(enumerate(tokens)), merges).encode(words)) == {
        w: encode_by_rank(w) for w in words
    }


def test_latin_and_sampled_code_points_match_reference_tokenizer(vocabulary, library):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 211),
    ]
    texts = [
        f"A{chr(code_point)}b {chr(code_point)}.{chr(code_point)}"
        for code_point in code_points
    ]
    assert bpe.TextEncoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_library(library, texts)


def test_edge_case_round_trip_matches_reference_tokenizer(spark, vocabulary, library):
    texts = (EDGE_CASE_TEXTS + TRICKY_TEXTS) * 2
    result = bpe.decode(
        bpe.encode(with_colliding_columns(make_documents_df(spark, texts)), vocabulary),
        vocabulary,
    )
    expected = [
        (ids, len(ids), library.decode(ids, skip_special_tokens=False))
        for ids in encode_with_library(library, texts)
    ]
    assert [
        (row.token_ids, row.n_tokens, row.decoded) for row in collect_sorted(result)
    ] == expected
    assert_columns_preserved(result, "token_ids", "n_tokens", "decoded")


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, vocabulary, texts):
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), vocabulary, packed=True), vocabulary
    )
    assert [(row.token_ids, row.decoded) for row in result.collect()] == [
        (b"", "")
    ] * len(texts)


def test_readable_decoding_restores_normalised_text_and_skips_unknown_ids(
    spark, vocabulary, library
):
    text = "naïve 漢字 😀 <|endoftext|> unbelievably "
    (ids,) = encode_with_library(library, [text])
    encoded = spark.createDataFrame(
        [([-5, *ids, None, 10**6],), (None,)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(encoded, vocabulary, readable=True).collect()
    ] == [text, ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_sample_corpus_matches_reference_tokenizer(spark, study, corpus, library):
    expected = [
        (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for ids in encode_with_library(
            library, [doc["text"] for doc in corpus["documents"]]
        )
    ]
    assert [
        row[1:] for row in collect_sorted(queries.bpe_round_trip(spark, study))
    ] == expected
