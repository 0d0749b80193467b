"""Backtracking byte-pair encoder: equal to merging pair by pair, and back again.  All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest

from hearth.llm.byte_pairs import BytePairs, TokenBytes, corpus_round_trip, decoded, default_tokenizer, encoded

ODD = ["", " ", "  two  spaces \n and\tlines ", "a" * 5000, "0" * 3000, " " * 999, "ab" * 2000, "-" * 130 + " " * 65 + "e",
       "<|endoftext|>x <|endoftext|>  y\n", "'s's'll don't", "\x1c\x1d \x85 \x00", "é՘֋ 1²x 中文 \U0001f600"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_and_texts_equal_the_library(library):
    rng, pairs, table = random.Random(5), BytePairs(default_tokenizer()), TokenBytes(default_tokenizer())
    mixed = ["".join(rng.choice("ab \n\t's<|>endoftxé中0.1- ՘\U0001f600") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    wordlike = ["".join(rng.choice("aeionst ") for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    for text in [*ODD, *mixed, *wordlike]:
        own = ids(pairs.encode(text))
        assert own == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert table.decode(np.array(own, np.int64)).decode() == library.decode(own, skip_special_tokens=False)


def merged_one_by_one(pairs: BytePairs, word: bytes) -> list[int]:
    """The plain definition: merge the pair of lowest rank, the leftmost first, until none can."""
    single = {byte: rank for rank, byte in enumerate(pairs.alphabet.values())}
    tokens = [single[b] for b in word]
    while found := [(pairs.merged[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in pairs.merged]:
        rank, i = min(found)
        tokens[i : i + 2] = [rank]
    return tokens


def test_backtracking_equals_merging_one_by_one():
    rng, pairs = random.Random(6), BytePairs(default_tokenizer())
    for _ in range(1500):
        word = bytes(rng.choice(b"aabcehlorst ") for _ in range(rng.randint(1, 24)))
        assert pairs.ranks(word) == merged_one_by_one(pairs, word), word


def test_columns_keep_nulls_empty(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "plain words"), (3, "plain words")], "doc_id long, text string")
    rows = df.select("text", encoded("text").alias("ids")).select("*", decoded("ids").alias("back")).collect()
    assert sorted((r.text or "", len(r.ids) // 4, r.back) for r in rows) == [("", 0, ""), ("", 0, ""), ("plain words", 2, "plain words"), ("plain words", 2, "plain words")]


def test_round_trip_of_a_corpus(spark, tmp_path, library):
    texts = {i: t for i, t in enumerate(ODD)} | {99: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in corpus_round_trip(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(want), hashlib.sha256(want.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
