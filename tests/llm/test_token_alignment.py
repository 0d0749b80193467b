"""Alignment of two tokenizers against a plain version over whole texts.  All texts are made up."""

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hearth.llm import lookup
from hearth.llm.byte_pairs import byte_alphabet
from hearth.llm.token_alignment import corpus_alignment, default_tokenizers

TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "the dog  ate\nthe catalogue ", "", None, " ", "\n", "a \n b  ", "foo ", "x\n\n y",
         "▁changed by one tokenizer", "<|endoftext|> and </s> are text", "Étranges mots, 中文 and \U0001f600!", "z" * 700 + " q", "the the the cat",
         "\x1c odd \x85 spaces\xa0here", "word " * 3000]


@pytest.fixture(scope="module")
def expected():
    byte_file, piece_file = default_tokenizers()
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    letters = byte_alphabet()

    def spelled(text):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        own = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        other = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        return (a, b, own, other) if b"".join(own) == b"".join(other) == (" " + text).encode() else ([], [], [], [])

    groups = []
    for text in TEXTS:
        a, b, own, other = spelled(text) if text else ([], [], [], [])
        found, both = defaultdict(lambda: ([], [])), set(_ends(own)) & set(_ends(other))
        for side, (ids, parts) in enumerate(((a, own), (b, other))):
            group = 0
            for i, end in zip(ids, _ends(parts)):
                found[group][side].append(i)
                group += end in both
        groups.append(list(found.values()))
    documents = Counter()
    for own in groups:
        documents.update({(a, b) for first, second in own for a in first for b in second})
    top = Counter()
    for (a, _), n in documents.items():
        top[a] = max(top[a], n)
    rows = []
    for i, own in enumerate(groups):
        links = [(a, b) for first, second in own for a in first for b in second]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        rows.append((i, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links),
                     sum(documents[p] == top[p[0]] for p in links), sum(documents[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return rows


def _ends(parts):
    total = 0
    for p in parts:
        total += len(p)
        yield total


def test_alignment_equals_the_plain_version(spark, tmp_path, expected, monkeypatch):
    monkeypatch.setattr(lookup, "SHARD", 7)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, text_hash string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, corpus_alignment(spark, str(tmp_path)).collect())) == expected
    assert expected[10][1] == 0 and expected[0][1] > 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_alignment(spark, str(tmp_path)).collect() == []
