import random

import xxhash

from hearth.llm.near_duplicates import BKTree, near_duplicate_groups, spanning_links, without_near_duplicates


def slow_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    marks = {i: slow_fingerprint(t) for i, t in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def made_up_rows():
    r = random.Random(3)
    words = [f"w{i}É" for i in range(60)]
    rows, n = [], 0
    for _ in range(25):
        base = r.choices(words, k=r.choice([1, 2, 3, 40, 300]))
        for _ in range(r.randint(1, 5)):
            copy = list(base)
            if len(copy) > 5:
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append((n, " ".join(copy)))
            n += 1
    return rows + [(n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "ONE Two"), (n + 4, "one\ttwo"), (n + 5, "x " * 60000)]


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in rows], "doc_id long, text string, bits string, component_id int")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == slow_groups(rows)
    left = {r.doc_id for r in without_near_duplicates(docs).collect()}
    assert left == {i for i, (_, c) in found.items() if i == c}


def test_one_row_of_a_group_stays(spark):
    text, other, third = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(3, text, "a"), (3, text, "b"), (7, text, "c"), (None, text, "d"), (3, other, "e"), (None, third, "f"), (None, third, "g"), (None, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in left.collect())) == [(0, ""), (0, third), (3, other), (3, text)]


def test_split_shards_lose_no_link(spark, monkeypatch):
    import hearth.llm.near_duplicates as m

    monkeypatch.setattr(m, "TREE_SIZE", 3)
    values = [0b1 << i for i in range(20)] + [0b111 << i for i in range(30, 50)]
    docs = spark.createDataFrame([(v,) for v in values], "bits long")
    links = [(r.u, r.v) for r in m.fingerprint_links(docs).collect()]
    group = {v: v for v in values}
    for _ in values:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2:
                    want[a] = want[b] = min(want[a], want[b])
    assert group == want


def test_tree_finds_all_within_radius():
    r = random.Random(1)
    values = [r.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert set(tree.within(q, 2)) == {v for v in values if (v ^ q).bit_count() <= 2}
    assert BKTree().within(5, 2) == [] and spanning_links([], [], 2) == []


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
