import random

import pytest

from hearth.llm.chunk_dedup import chunk_ends, without_repeated_chunks
from hearth.llm.repeated_text import WINDOW, without_repeated_text
from hearth.llm.suffix_groups import suffix_array

SCHEMA = "doc_id long, text string, start int, kept string"


def made_up_rows():
    r = random.Random(9)

    def prose(n):
        return "".join(r.choices("abcdefgh ñ", k=n))

    passages = [prose(n) for n in (390, 399, 401, 420, 700, 1500)]
    rows = []
    for i in range(60):
        text = prose(r.randint(0, 900))
        for _ in range(r.randint(0, 3)):
            p = r.choice(passages)
            a = r.randint(0, 40)
            text += p[a : len(p) - r.randint(0, 40)] + prose(r.choice([0, 3, 200]))
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, "ab" * 700), (103, "x" * 401), (104, rows[4][1] + "y"), (105, passages[5]), (106, passages[5]),
             (None, passages[5][:450]), (107, "q" * 399), (107, passages[4]), (103, "x" * 401), (108, prose(60_000) + passages[5])]
    return rows


def slow_removal(rows):
    seen, out = {}, []
    texts = [(t or "").encode() for _, t in rows]
    for t in texts:
        for i in range(len(t) - WINDOW + 1):
            w = hash(t[i : i + WINDOW])
            seen[w] = seen.get(w, 0) + 1
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - WINDOW + 1):
            if seen[hash(t[i : i + WINDOW])] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


@pytest.mark.parametrize("limit", [5000, 1])
def test_removal_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr("hearth.llm.repeated_text.SORTED", limit)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*x, 1, "x") for x in rows], SCHEMA)
    found = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_text(docs).collect()]
    assert sorted(found) == sorted(slow_removal(rows))


def test_suffix_array_matches_sorting():
    r = random.Random(1)
    for _ in range(5000):
        text = [r.randint(1, r.choice([1, 2, 3, 9])) for _ in range(r.randint(0, 14))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_chunks_resist_shifts():
    r = random.Random(3)
    data = bytes(r.choices(range(97, 123), k=5000))
    ends = chunk_ends(data)
    assert ends[-1] == 5000 and chunk_ends(b"") == []
    moved = {e - 7 for e in chunk_ends(b"1234567" + data)}
    assert len(set(ends) - moved) <= 2
    accented = "é€".encode() * 2000
    assert all(accented[a:b].decode() for a, b in zip([0, *chunk_ends(accented)], chunk_ends(accented)))


def test_later_copies_of_passages_go(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(4000)]
    passage, line = " ".join(r.choices(words, k=70)), " ".join(r.choices(words, k=6))
    rows = [(i, " ".join(r.choices(words, k=90)) + f" {line} " + (passage if i % 3 == 0 else "") + " " + " ".join(r.choices(words, k=50))) for i in range(30)]
    rows += [(40, rows[1][1]), (41, None), (42, ""), (None, rows[2][1]), (43, "z" * 100_000), (1, rows[1][1])]
    docs = spark.createDataFrame([(*x, 1, "x") for x in rows], SCHEMA)
    found = {x.doc_id: x for x in without_repeated_chunks(docs).collect()}
    assert found[0].n_removed == 0 and all(found[i].n_removed == 0 for i in range(30) if i % 3 and i != 2)
    assert all(0.6 * len(passage) < found[i].n_removed <= len(passage) + 60 for i in range(3, 30, 3))
    assert found[40].kept == b"" and found[41].n_bytes == found[42].n_bytes == 0
    assert {found[2].n_removed > 0, found[None].n_removed > 0} == {True, False}
    assert without_repeated_chunks(docs.limit(0)).count() == 0 == without_repeated_text(docs.limit(0)).count()


def test_passages_of_fifty_words_are_found(spark):
    r = random.Random(6)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(4000)]
    passages = [" ".join(r.choices(words, k=50))[:305] for _ in range(500)]
    rows = [(i, " ".join([*r.choices(words, k=30), passages[i % 500], *r.choices(words, k=30)])) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id for x in without_repeated_chunks(docs).filter("n_removed > 0").collect()}
    assert not found & set(range(500)) and len(found) >= 490
