import random
import re
import time

from hearth.llm.personal_data import CANDIDATE, candidates, formatted_spans, masked, personal_spans

# All addresses, numbers and keys here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    def passes(kind, s):
        digits = [int(c) for c in s if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in s.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]


def test_formats_match_plain_patterns():
    r = random.Random(8)
    for _ in range(20_000):
        text = "".join(r.choices(["a", "@", ".", "b.c", "1", "25", "4111111111111111", " ", "-", "+1", "(", "é", "10.0.0.1"], k=r.randint(0, 14)))
        assert formatted_spans(text) == plain(text), text


def test_contexts_reveal_unseen_identifiers(spark):
    r = random.Random(3)
    keys = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(12)]
    rows = [(i, f'é some words token = "{k}" and more', 1, "x") for i, k in enumerate(keys)]
    rows += [(50, 'here token = "ZX-99-unseen-7" stands, order ZX-98-other-6 too, write to me@example.org', 1, "x"),
             (51, None, 1, "x"), (52, "", 1, "x"), (53, "1" * 200_000, 1, "x"), (None, "call +1 (555) 010-9999 now", 1, "x")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, base int, spans string")
    found = {x.doc_id: x for x in personal_spans(docs).collect()}
    assert found[50].spans == "email:72:86,id:14:28" and found[50].base == "email:72:86"
    assert all(found[i].spans.startswith("id:") for i in range(12))
    assert found[51].spans == found[52].spans == found[53].spans == ""
    texts = {x.doc_id: x.text for x in masked(docs).collect()}
    assert texts[50] == 'here token = "<id>" stands, order ZX-98-other-6 too, write to <email>'
    assert texts[None] == "call <phone> now" and texts[51] is None and texts[53] == "1" * 200_000
    assert masked(docs).count() == len(rows) + 1 and masked(docs.limit(0)).count() == 0


def test_long_numbers_words_and_lists():
    assert formatted_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    text = "token " + "w" * 10_000 + " \n" * 500 + "ab12cd34ef"
    assert [(c["value"], c["phrase"]) for c in candidates(text, [])] == [("ab12cd34ef", "token " + "w" * 10_000)]
    text = "a1@b.cc, id AB-12345-x; " * 50_000
    began = time.time()
    assert len(candidates(text, formatted_spans(text))) == 50_000
    assert time.time() - began < 30


def test_candidates_stand_outside_other_spans():
    r = random.Random(4)
    for _ in range(3000):
        text = "".join(r.choices(["x1y2z3w4q5", " ", "mail", "a@b.cc", "=", "\"", "4111 1111 1111 1111", "\n"], k=r.randint(0, 12)))
        taken = formatted_spans(text)
        free = [m.span() for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b in taken)]
        wanted = [(*s, " ".join(text[: s[0]].lower().split()[-2:])) for s in free if len(text[: s[0]].split()) > 1]
        assert [(c["start"], c["end"], c["phrase"]) for c in candidates(text, taken)] == wanted, text
