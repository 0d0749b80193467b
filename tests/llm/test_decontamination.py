import random

from hearth.llm.decontamination import ItemSearch, benchmark_matches, best_end, normalised, without_benchmark


def slow_best(item, text):
    """Smallest edit distance of item to any part of text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(new[-1] + 1, row[i + 1] + 1, row[i] + (c != d)))
        row, best = new, min(best, new[-1])
    return best


def edited(r, text, n):
    text = list(text)
    for _ in range(n):
        i = r.randrange(len(text))
        text[i : i + 1] = r.choice([[], ["q"], [text[i], "q"]])
    return "".join(text)


def test_distance_matches_dynamic_programming():
    r = random.Random(1)
    for _ in range(300):
        item, text = ("".join(r.choices("ab c", k=r.randint(1, n))) for n in (90, 120))
        assert best_end(item, text, 0, len(text))[0] == slow_best(item, text)


def test_search_finds_all_within_the_budget():
    r = random.Random(4)
    words = ["".join(r.choices("abcdefg", k=r.randint(2, 7))) for _ in range(80)]
    items = [(i, " ".join(r.choices(words, k=r.randint(1, 40)))) for i in range(25)]
    find = ItemSearch(items, 0.05)
    for _ in range(60):
        text = " ".join(r.choices(words, k=30))
        for _ in range(2):
            item = r.choice(items)[1]
            text += " " + edited(r, item, r.randint(0, len(item) // 15))
        want = {i: d for i, t in items if (d := slow_best(t, text)) <= int(len(t) * 0.05)}
        assert {i: d for i, d, _ in find(text)} == want


def test_documents(spark, monkeypatch):
    item = "The quick brown fox jumps over the lazy dog while nobody is looking at it."
    rows = [(1, f"xx {item.upper()} yy", 0), (2, "nothing here", 0), (3, None, 0), (4, "", 0), (None, "no key", 0),
            (5, "w " * 100_000 + item.replace("fox", "fix\n"), 0), (5, "w " * 100_000 + item.replace("fox", "fix\n"), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, " ", "x"), (10, "absent words of another item", "x")],
                                  "item_id long, text string, doc_id string")
    for size in (10**6, 20):
        monkeypatch.setattr("hearth.llm.decontamination.PASS_CHARS", size)
        found = sorted((r.doc_id, r.item_id, r.distance) for r in benchmark_matches(docs, bench).collect())
        assert found == [(1, 7, 0), (5, 7, 1), (5, 7, 1)]
    assert sorted((r.doc_id or 0) for r in without_benchmark(docs, bench).collect()) == [0, 2, 3, 4]
    # One row without an id and one that shares its id with a clean text hold the item.
    mixed = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too"), (1, "clean too")], "doc_id long, text string")
    assert sorted(r.text for r in without_benchmark(mixed, bench).collect()) == ["clean", "clean too", "clean too"]
    assert benchmark_matches(docs, bench.limit(0)).count() == 0 and without_benchmark(docs.limit(0), bench).count() == 0
    assert normalised(None) == ""
