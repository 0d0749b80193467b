"""Personal data in texts: formats with a rule of their own, and identifiers known by context.

E-mail and IP addresses, card and phone numbers are found by format.  Other identifiers have no
fixed format but stand in fixed phrases (``token = "..."``).  Those phrases are learnt from the
corpus: identifiers that are certain seed a graph of phrases and the identifiers they introduce,
confidence spreads over it for a few rounds, and what a trusted phrase introduces is reported.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved
from hearth.llm.spans import merged

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ["email", "ip", "card", "phone"]

# An identifier is a run of these characters, at least 8 of them, with a digit among them.
CANDIDATE = re.compile(r"(?<![\w@.+-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9][A-Za-z0-9_-]{6,}[A-Za-z0-9](?![\w@])")
# Certain enough to learn from: a long hexadecimal key.
SEED = re.compile(r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,}")
WORD = re.compile(r"\S+")
ROUNDS = 3
# Different identifiers that a phrase must introduce, and the confidence that makes it trusted.
MIN_IDENTIFIERS = 3
TRUSTED = 0.8


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            yield m.span()
            last = m.end()
        at = text.find("@", max(last, at + 1))


def _luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def formatted_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and then by place."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Possible identifiers outside ``taken``, each with the phrase (two words) before it.

    A word that the identifier stands in counts as far as it comes before."""
    spans, words, at, word, found = merged([(a, b) for _, a, b in taken]), None, 0, 0, []
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if at < len(spans) and spans[at][0] < m.end():
            continue
        words = words or [w.span() for w in WORD.finditer(text)]
        while word < len(words) and words[word][0] < m.start():
            word += 1
        if word > 1:
            (a, b), (c, d) = words[word - 2 : word]
            found.append({"phrase": f"{text[a:b]} {text[c:min(d, m.start())]}".lower(), "value": m[0], "start": m.start(),
                          "end": m.end(), "seed": bool(SEED.fullmatch(m[0]))})
    return found


def trusted_phrases(uses: DataFrame) -> DataFrame:
    """Phrases that mostly introduce identifiers, from ``uses`` (phrase, value, seed).

    A phrase is as sure as the values it introduces are on average; a value is as sure as the
    surest phrase before it."""
    graph = saved(uses.groupBy("phrase", "value").agg(F.max("seed").alias("seed")), "phrases")
    sure = graph.groupBy("value").agg(F.max("seed").cast("double").alias("sure"))
    for _ in range(ROUNDS):
        values = sure.withColumnRenamed("value", "v")
        phrases = saved(graph.join(values, F.col("value") == F.col("v")).groupBy("phrase").agg(
            F.avg("sure").alias("trust"), F.count("*").alias("n")).filter(F.col("n") >= MIN_IDENTIFIERS), "phrases")
        known = phrases.select(F.col("phrase").alias("p"), "trust")
        sure = graph.join(known, F.col("phrase") == F.col("p"), "left").groupBy("value").agg(
            F.greatest(F.max("seed").cast("double"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("sure"))
    return phrases.filter(F.col("trust") >= TRUSTED).select("phrase")


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_email, n_ip, n_card, n_phone, base, spans) for each of ``docs``.

    ``base`` and ``spans`` list kind:start:end in characters, comma-joined; ``spans`` adds the
    identifiers known by context, of kind ``id``.  Null and empty texts have none.  Repeated rows
    each count, and get equal spans."""
    candidate = "phrase string, value string, start long, end long, seed boolean"

    @F.arrow_udf(f"base string, counts array<long>, candidates array<struct<{candidate.replace(' ', ':').replace(',:', ',')}>>")
    def find(texts: pa.Array) -> pa.Array:
        base, counts, more = [], [], []
        for text in texts:
            text = text.as_py() or ""
            spans = formatted_spans(text)
            kinds = [s[0] for s in spans]
            base.append(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
            counts.append([kinds.count(k) for k in KINDS])
            more.append(candidates(text, spans))
        kind = pa.list_(pa.struct([("phrase", "string"), ("value", "string"), ("start", "int64"), ("end", "int64"), ("seed", "bool")]))
        return pa.StructArray.from_arrays([pa.array(base, "string"), pa.array(counts, pa.list_(pa.int64())), pa.array(more, kind)],
                                          ["base", "counts", "candidates"])

    found = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), find("text").alias("f")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "f.*"), "personal-data")
    uses = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    trusted = trusted_phrases(uses).withColumnRenamed("phrase", "p")
    span = F.struct("start", F.concat_ws(":", F.lit("id"), "start", "end").alias("span"))
    added = uses.join(trusted, F.col("phrase") == F.col("p")).groupBy(F.col("row").alias("r")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list(span)), lambda s: s["span"])).alias("added"))
    spans = F.concat_ws(",", F.nullif("base", F.lit("")), "added").alias("spans")
    return found.join(added, F.col("row") == F.col("r"), "left").select(
        "doc_id", "text_hash", *(F.col("counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)), "base", spans)


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``."""
    spans = personal_spans(docs).filter("spans <> ''").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, listed in zip(texts.to_pylist(), spans.to_pylist()):
            cuts = sorted((int(a), -int(b), k) for k, a, b in (s.split(":") for s in listed.split(","))) if listed else []
            parts, last = [], 0
            for a, b, kind in cuts:
                if a >= last:
                    parts += [text[last:a], f"<{kind}>"]
                last = max(last, -b)
            out.append("".join([*parts, text[last:]]) if parts else text)
        return pa.array(out, "string")

    here = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(spans, here, "left").withColumn("text", mask("text", "_spans")).select(*docs.columns)


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the corpus, with a digest of the formatted kinds."""
    found = personal_spans(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
