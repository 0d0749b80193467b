import itertools
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearth.llm.packing import bucket_lengths, packed, token_counts
from hearth.llm.tokens import Encoder, default_tokenizer, framed, next_record, read_records, read_token_files, write_token_files

TEXTS = [None, "", " ", "Two  words\n\nand\tmore\x1c\x85 it's", "ÀÉ é ́ ﬁ ΑΣ Σ", "<|endoftext|> a<|startoftext|>b", "x" * 3000, "word! " * 50_000]


def test_encoder_equals_whole_texts():
    whole, encode = Tokenizer.from_file(default_tokenizer()), Encoder(default_tokenizer())
    r = random.Random(1)
    texts = TEXTS + ["".join(r.choices("ab'sÉ \n\t\r  .,1́<|>_", k=40)) for _ in range(3000)]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_files_round_trip(spark, tmp_path):
    rows = [(i * 7 % 97, t, 5, "x") for i, t in enumerate(TEXTS * 4)] + [(None, "no key", 5, "x"), (3, "twice", 5, "x"), (3, "twice", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")
    files = write_token_files(docs, str(tmp_path))
    found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    whole, texts, start = Tokenizer.from_file(default_tokenizer()), defaultdict(set), 0
    for doc, text, *_ in rows:
        texts[doc].add(tuple([*whole.encode(text or "", add_special_tokens=False).ids, 2]))
    for r in found:
        ids = tuple(np.frombuffer(r.ids, "<u4").tolist())
        assert r.start == start and ids in texts[r.doc_id]
        start += len(ids)
    first = files.orderBy("part").first()
    order = list(range(first.records))[::-1]
    assert [d for d, _ in read_records(first.file, order)] == [r.doc_id for r in found[: first.records]][::-1]
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path))).count() == 0


def test_damage_is_noticed(tmp_path):
    crc = zlib.crc32(b"abc")
    record = framed(b"abc")
    assert struct.unpack("<I", record[-4:])[0] == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
    for i in range(len(record)):
        (tmp_path / "f").write_bytes(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
        with (tmp_path / "f").open("rb") as f, pytest.raises(ValueError):
            next_record(f)


def test_bucket_lengths_are_optimal():
    r = random.Random(2)
    for _ in range(200):
        histogram = {n: r.randint(1, 9) for n in r.sample(range(1, 30), r.randint(1, 7))}
        k = r.randint(1, 4)

        def padding(ends):
            return sum(c * (min(e for e in ends if e >= n) - n) for n, c in histogram.items())

        best = min(padding((*c, max(histogram))) for c in itertools.combinations_with_replacement(histogram, k - 1))
        chosen = bucket_lengths(histogram, k)
        assert len(chosen) <= k and padding(chosen) == best
    assert bucket_lengths({}, 3) == []


def test_batches_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr("hearth.llm.packing.GROUP_ROWS", 7)
    r = random.Random(6)
    rows = [(i, r.choice([0, 1, 5, 40, 100, 101, 950])) for i in range(80)] + [(None, 30), (5, None), (79, 12)]
    docs = spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, n_tokens long, length string")
    found = packed(docs, max_length=100, buckets=3, batch_tokens=250).collect()
    assert sum(x.length for x in found) == sum(n or 0 for _, n in rows)
    assert len({(x.doc_id, x.start, x.length) for x in found if x.doc_id != 79}) == sum(x.doc_id != 79 for x in found)
    batches = defaultdict(list)
    for x in found:
        assert x.length <= x.bucket_length
        batches[x.bucket_length, x.batch].append(x.place)
    full = {n: max(1, 250 // n) for n, _ in batches}
    assert len(full) <= 3 and all(sorted(p) == list(range(len(p))) and len(p) <= full[n] for (n, _), p in batches.items())
    assert all(len(p) == full[n] or (n, b + 1) not in batches for (n, b), p in batches.items())
    assert packed(docs.limit(0)).count() == 0


def test_token_counts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "word", 0)], "doc_id long, text string, n_tokens int")
    assert sorted(map(tuple, token_counts(docs).collect())) == [(1, 1), (2, 1), (3, 2)]
