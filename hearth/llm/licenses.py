"""Licence recognition: known sentences first, then rules over their sequence.

A document's sentences are normalised (lower case, letters and digits only) and looked up in a
table of known licence sentences.  Headings and copyright lines often lack a full stop and run into
the next sentence, so any whole lines that make up a known sentence count.

What remains is the sequence of sentence names, against which the rules are tried in order: each
names a licence and the sentences that state it, one after the other.  A rule uses up the
sentences it matches, so the longer rules come first.

Everything is a column expression on the document's own row: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents

# Sentence name and the sentences that go by it; a colon or semicolon ends one as well.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "gpl-3-name": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.", "Released under the GNU General Public License, version 3."],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;"],
    "gpl-2-later": ["either version 2 of the License, or (at your option) any later version."],
    "gpl-3-later": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by-4-name": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0."],
    "apache-basis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "apache-see": ["See the License for the specific language governing permissions and limitations under the License."],
    "apache-2-title": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/."],
    "apache-terms": ["TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION."],
    "gpl-2-only": ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
    "lgpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;"],
    "lgpl-2.1-later": ["either version 2.1 of the License, or (at your option) any later version."],
    "lgpl-3-later": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl-3-name": ["Licensed under the GNU Lesser General Public License, version 3.", "Released under the GNU Lesser General Public License, version 3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "agpl-3-later": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl-3-name": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the GNU Affero General Public License, version 3.", "This work is licensed under the GNU Affero General Public License, version 3."],
    "mpl-subject": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "mpl-2-copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "mpl-2-name": ["Licensed under the Mozilla Public License, version 2.0.", "Released under the Mozilla Public License, version 2.0.", "This work is licensed under the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0."],
    "epl-2-terms": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/.", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution,"],
    "epl-2-name": ["Licensed under the Eclipse Public License, version 2.0.", "Released under the Eclipse Public License, version 2.0.", "This work is licensed under the Eclipse Public License, version 2.0.", "Eclipse Public License - v 2.0."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "isc-name": ["Licensed under the ISC License.", "Released under the ISC License.", "This work is licensed under the ISC License."],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "unlicense-domain": ["This is free and unencumbered software released into the public domain."],
    "unlicense-grant": ["Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
}
# Licence and the sentences that state it, in order.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-2-name", "apache-comply", "apache-copy", "apache-basis", "apache-see"]),
    ("Apache-2.0", ["apache-2-name", "apache-comply"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("Apache-2.0", ["apache-2-title", "apache-terms"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "lgpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-3.0-only", ["lgpl-3-name"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("AGPL-3.0-only", ["agpl-3-name"]),
    ("MPL-2.0", ["mpl-subject", "mpl-2-copy"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("EPL-2.0", ["epl-2-terms"]),
    ("EPL-2.0", ["epl-2-name"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-name"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-domain", "unlicense-grant"]),
    ("Unlicense", ["unlicense-domain"]),
    ("GPL-2.0-or-later", ["gpl-grant", "gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
]
# Every known sentence has one of these words; other texts need no closer look.
TELLTALE = "(?i)licen[sc]e|permission|permitted|redistribut|compliance|mozilla|unencumbered|anyone is free to copy|terms and conditions"
# Sentences end at these marks before white space; any line break may begin or end one as well.
SENTENCE_END = r"(?<=[.:;!?])\s+"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def normalised_lines(text: Column) -> Column:
    """``text`` normalised line by line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), "[^a-z0-9\n]+", " "), " ?\n ?", "\n"))


def license_scan(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences, unmatched) for each document with a known licence sentence.

    ``licenses`` lists each licence once, ``sentences`` the names of the sentences in order of
    appearance and ``unmatched`` those that no rule used.  Null and empty texts hold none;
    repeated rows are reported each."""
    known = docs.sparkSession.createDataFrame([(n, s) for n, many in SENTENCES.items() for s in many], "name string, sentence string")
    table = {r[1]: r[0] for r in known.select("name", normalised(F.col("sentence"))).collect()}  # the table above
    names = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])

    # The longest first: some known sentences begin with another.
    lines = "|".join(s.replace(" ", "[ \n]+") for s in sorted(table, key=len, reverse=True))

    def known_in(sentence: Column) -> Column:
        return F.regexp_extract_all(normalised_lines(sentence), F.lit(f"(?m)^(?:{lines})$"), F.lit(0))

    telling = F.filter(F.split("text", SENTENCE_END), lambda s: s.rlike(TELLTALE))
    stated = F.transform(F.flatten(F.transform(telling, known_in)), lambda s: F.element_at(names, normalised(s)))
    found = docs.filter(F.col("text").rlike(TELLTALE)).select("doc_id", stated.alias("sentences"))
    # "<a><b><c>" holds the sequence; what a rule has used becomes a gap.
    left = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">"))
    found = found.filter(F.size("sentences") > 0).withColumn("left", left)
    licenses = []
    for n, (license_, sequence) in enumerate(RULES):
        stated = "".join(f"<{s}>" for s in sequence)
        found = found.withColumn(f"rule_{n}", F.when(F.contains("left", F.lit(stated)), license_))
        found = found.withColumn("left", F.replace("left", F.lit(stated), F.lit("|")))
        licenses.append(f"rule_{n}")
    return found.select("doc_id", F.array_distinct(F.array_compact(F.array(*licenses))).alias("licenses"), "sentences",
                        F.regexp_extract_all("left", F.lit("<([^>]+)>")).alias("unmatched"))


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents of the corpus."""
    return license_scan(documents(spark, folder, "doc_id", "text"))
