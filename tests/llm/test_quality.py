import math
import random
from collections import Counter

import numpy as np
import pytest

from hearth.llm.kneser_ney import ORDER, count_ngrams, log_probability, surprise, train
from hearth.llm.quality_classifier import classify_quality
from hearth.llm.quality_rules import quality_verdicts, repeated_words, with_good_quality

SCHEMA = "doc_id long, lang string, text string, surprise int, low string"


def made_up_docs():
    r = random.Random(5)
    words = ["".join(r.choices("aeioulnrst", k=r.randint(2, 9))) for _ in range(300)]
    docs = [(i, "xx", " ".join(r.choices(words, k=r.randint(40, 200)))) for i in range(160)]
    noise = [(200 + i, "xx", " ".join("".join(r.choices("QZXJKVW#%&0123456789", k=6)) for _ in range(80))) for i in range(4)]
    odd = [(300, "xx", None), (301, None, "a b"), (302, "xx", ""), (303, None, None), (304, "xx", "one two three four five " * 20000)]
    return [(*d, 0, "x") for d in docs + noise + odd + [docs[0]]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


def test_counts_match_brute_force(docs):
    want = Counter()
    for _, lang, text, *_ in made_up_docs():
        data = bytes(ORDER) + (text or "").encode()
        want.update((lang or "", data[i : i + ORDER]) for i in range(len(data) - ORDER + 1) if text or i)
        if not text:
            want[(lang or "", bytes(ORDER))] += 1
    found = {(r.lang, r.gram.to_bytes(ORDER, "big")): r.n for r in count_ngrams(docs).collect()}
    assert found == dict(want)


def test_probabilities_sum_to_one_and_shards_agree(docs, monkeypatch):
    model = train(docs)
    for context in (b"aeio", b" qqq", b"\0\0\0\0", b"ZZZZ"):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert 0.98 < np.exp(log_probability(model, "xx", grams)).sum() < 1.000001
    monkeypatch.setattr("hearth.llm.kneser_ney.SHARD", 1000)
    split = train(docs)
    assert split.shards > 1
    texts = ["arena stone", "zzz", "", None]
    one, two = (surprise(m, ["xx"] * 4, texts) for m in (model, split))
    assert one[:2] == pytest.approx(two[:2]) and one[2:] == two[2:] == [None, None]
    assert surprise(model, ["unknown"], ["text"]) == [None]


def test_repeated_words():
    r = random.Random(2)
    for _ in range(200):
        words = r.choices("ab", k=r.randint(0, 14))
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repeated_words(words) == len(want)


def test_verdicts(docs):
    rows = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert all(rows[i].kept for i in range(160))
    assert not any(rows[i].kept for i in (*range(200, 204), *range(300, 305)))
    assert rows[304].n_repeat_words == rows[304].n_words == 100_000 and rows[304].base_failed
    assert not rows[200].base_failed and math.isfinite(rows[200].perplexity)
    left = with_good_quality(docs)
    assert left.columns == docs.columns and left.count() == 161


def test_common_symbol_noise_is_rejected(spark):
    r = random.Random(8)
    words = ["".join(r.choices("aeioulnrst", k=r.randint(2, 9))) for _ in range(300)]
    good = [(i, "xx", " ".join(r.choices(words, k=r.randint(40, 200)))) for i in range(200)]
    # Made-up noise: the same words with symbols after each, in every ninth document.
    noise = [(300 + i, "xx", "".join(w + r.choice(marks) for w in r.choices(words, k=r.randint(40, 200))))
             for i in range(25) for marks in [[" | "] if i % 2 else ["%%% ", "$$$ ", "*** ", "&&& "]]]
    docs = spark.createDataFrame(good + noise, "doc_id long, lang string, text string")
    kept = {x.doc_id for x in quality_verdicts(docs).filter("kept").collect()}
    assert kept == set(range(200))


def test_classifier_on_held_out_texts(spark, docs):
    trusted = spark.createDataFrame([(i, 1) for i in range(130)], "doc_id long, quality int")
    rows = {r.doc_id: r.good for r in classify_quality(docs, trusted).collect()}
    assert sum(rows[i] for i in range(130, 160)) >= 25
    assert not any(rows[i] for i in (*range(200, 204), 300, 302, 303)) and rows[301] is None


def test_classifier_learns_from_every_trusted_text(spark, docs, monkeypatch):
    learned = []
    monkeypatch.setattr("hearth.llm.quality_classifier.train", lambda texts: learned.append(texts.count()) or train(texts))
    classify_quality(docs.filter("doc_id < 100"), spark.range(1, 91).withColumnRenamed("id", "doc_id"))
    assert learned == [90]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_verdicts(none).count() == 0
    assert classify_quality(none, none.select("doc_id")).count() == 0
