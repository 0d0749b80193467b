import textwrap

from hearth.llm.licenses import RULES, SENTENCES, license_scan


def test_rules_over_sentence_sequences(spark):
    first = {n: s[0] for n, s in SENTENCES.items()}
    rows = [(n, "Some words. " + "\n * ".join(first[s] for s in names) + " More words.") for n, (_, names) in enumerate(RULES)]
    rows += [(50, "a heading without an end\nReleased under the MIT License.\nAnd on. Licensed under CC BY-NC 4.0. "),
             (51, first["bsd-source"]), (52, "A licence to fish."), (53, None), (54, ""), (55, "word. " * 100_000 + first["gpl-3-name"])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:1]], "doc_id long, text string, sentences string, left int")
    found = license_scan(docs).collect()
    assert len(found) == len(RULES) + 1 + 3
    found = {r.doc_id: r for r in found}
    for n, (license_, names) in enumerate(RULES):
        assert (found[n].licenses, found[n].sentences, found[n].unmatched) == ([license_], names, [])
    assert found[50].licenses == ["MIT", "CC-BY-NC-4.0"] and found[55].licenses == ["GPL-3.0-only"]
    assert (found[51].licenses, found[51].unmatched) == ([], ["bsd-source"])
    assert license_scan(docs.limit(0)).count() == 0


def test_wrapped_texts_under_headings(spark):
    first = {n: s[0] for n, s in SENTENCES.items()}

    def wrapped(*parts):
        return "\n\n".join(textwrap.fill(p, 76) for p in parts)

    mit = wrapped("MIT License", "Copyright (c) 2024 A. Name", first["mit-grant"], first["mit-notice"], "THE SOFTWARE IS PROVIDED \"AS IS\"")
    bsd = wrapped("BSD 3-Clause License", "Copyright (c) 2024, A. Name", first["bsd-grant"], "1. " + first["bsd-source"],
                  "2. " + first["bsd-binary"], "3. " + first["bsd-endorse"], "THIS SOFTWARE IS PROVIDED")
    apache = wrapped('Copyright 2024 A. Name', first["apache-2-name"].rstrip(".") + ' (the "License"); ' + first["apache-comply"] + " You may obtain a copy of the License at",
                     "    http://www.apache.org/licenses/LICENSE-2.0", first["apache-basis"] + " " + first["apache-see"])
    mozilla = wrapped(first["mpl-subject"] + " 2.0. " + first["mpl-2-copy"])
    lesser = wrapped("This library is free software; " + first["lgpl-grant"] + " " + first["lgpl-2.1-later"], "This library is distributed in the hope that it will be useful")
    affero = wrapped("This program is free software: " + first["agpl-3-later"])
    rows = {
        "apache": (apache, ["Apache-2.0"]),
        "apache in comments": ("\n".join("# " + x for x in apache.split("\n")), ["Apache-2.0"]),
        "apache text": (wrapped("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", first["apache-terms"], "1. Definitions."), ["Apache-2.0"]),
        "mozilla": (mozilla, ["MPL-2.0"]),
        "lesser": (lesser, ["LGPL-2.1-or-later"]),
        "affero": (affero, ["AGPL-3.0-or-later"]),
        "isc": (wrapped("ISC License", "Copyright (c) 2024, A. Name", first["isc-grant"], "THE SOFTWARE IS PROVIDED"), ["ISC"]),
        "unlicense": (wrapped(first["unlicense-domain"], first["unlicense-grant"]), ["Unlicense"]),
        "mit": (mit, ["MIT"]),
        "comment": ("/*\n" + "\n".join(f" * {x}".rstrip() for x in mit.split("\n")) + "\n */\nint x;", ["MIT"]),
        "windows": (mit.replace("\n", "\r\n"), ["MIT"]),
        "no blank lines": (mit.replace("\n\n", "\n"), ["MIT"]),
        "bsd": (bsd, ["BSD-3-Clause"]),
        "line amid others": ("Notes\nReleased under the MIT License\nand more text below", ["MIT"]),
        "wrapped amid others": ("Notes\nThis work is licensed under the GNU General\nPublic License, version 3\nSee below", ["GPL-3.0-only"]),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in rows.items()], "doc_id string, text string")
    found = {r.doc_id: (r.licenses, r.unmatched) for r in license_scan(docs).collect()}
    assert found == {k: (want, []) for k, (_, want) in rows.items()}
    inside = spark.createDataFrame([(1, "This is not released under the MIT License\nat all")], "doc_id long, text string")
    assert license_scan(inside).count() == 0
