"""Quality rules: plain text measures, then bands of language-model perplexity.

A document fails the plain rules when it has very few words or repeats itself.  Of the others,
those whose perplexity lies far outside what their language usually shows are rejected too:
above the band is noise, below it are lists, tables and boilerplate.

Each language has two models, from the two halves of its documents, and a document is scored by
the model that has not seen it: a model finds nothing odd in the noise it was trained on.  For the
same reason models and bands come only from exemplary documents, which pass the plain rules and
have few symbols; every document is scored.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import SPACES, documents, saved, text_hash, without
from hearth.llm.kneser_ney import Model, surprise, train

WORD = re.compile(f"[^{SPACES}]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# An exemplary document has fewer symbols than this share of its words.
SYMBOL_PERCENT = 2
WINDOW = 5
# Half the width of a language's band in interquartile ranges, and what a text of n bytes may
# lie outside it by chance: NOISE / sqrt(n).
BAND = 12.0
NOISE = 6.0

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of WINDOW words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def plain(n_words, n_repeat_words):
    """Whether a document passes the plain rules; takes numbers or columns."""
    return (n_words >= MIN_WORDS) & (100 * n_repeat_words <= MAX_REPEATED_PERCENT * n_words)


def exemplary(n_words, n_symbols, n_repeat_words):
    """Whether a document may show what its language is like; takes numbers or columns."""
    return plain(n_words, n_repeat_words) & (100 * n_symbols < SYMBOL_PERCENT * n_words)


def exemplary_text(text: str | None) -> bool:
    n_words, _, n_symbols, _, n_repeat_words = measures(text)
    return exemplary(n_words, n_symbols, n_repeat_words)


def half(other: bool):
    """Name of the model that a document trains, or of the ``other`` one, which scores it."""
    side = F.pmod(F.xxhash64("text") % 2 + int(other), F.lit(2)).cast("string")
    return F.concat_ws("/", F.coalesce("lang", F.lit("")), side).alias("lang")


def measured(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, text_hash, lang, n_bytes, the MEASURES, surprise) of each document."""
    fields = ", ".join(f"{m} long" for m in MEASURES)

    @F.arrow_udf(f"{fields}, surprise double")
    def measure(langs: pa.Array, texts: pa.Array) -> pa.Array:
        langs, texts = langs.to_pylist(), texts.to_pylist()
        found = zip(*map(measures, texts))
        return pa.StructArray.from_arrays(
            [*(pa.array(x, "int64") for x in found), pa.array(surprise(model, langs, texts), "float64")],
            [*MEASURES, "surprise"])

    lang = F.coalesce("lang", F.lit("")).alias("lang")
    return docs.select("doc_id", text_hash(), lang, F.octet_length("text").alias("n_bytes"), measure(half(other=True), "text").alias("m")).select(
        "doc_id", "text_hash", "lang", "n_bytes", "m.*")


def bands(scores: DataFrame) -> DataFrame:
    """(lang, low, high): the log-perplexity band of each language, from its exemplary documents."""
    quarters = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000)
    width = BAND * (F.col("q")[2] - F.col("q")[0])
    typical = scores.filter(exemplary(F.col("n_words"), F.col("n_symbols"), F.col("n_repeat_words")))
    return typical.groupBy("lang").agg(quarters.alias("q")).select(
        F.col("lang"), (F.col("q")[1] - width).alias("low"), (F.col("q")[1] + width).alias("high"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, MEASURES, base_failed, perplexity, kept, text_hash) for each of ``docs`` (doc_id, lang, text).

    Null texts count as empty and fail the plain rules.  Documents without a language form a
    group of their own.  Repeated rows each count and get equal verdicts.  A language without
    exemplary documents is judged by the plain rules alone."""
    scores = saved(measured(docs, train(docs.select(half(other=False), "text"), exemplary_text)), "quality")
    # A table of a few languages: Spark sees its size and need not shuffle the scores.
    allowed = saved(bands(scores).withColumnRenamed("lang", "band_lang"), "perplexity-bands")
    failed = ~plain(F.col("n_words"), F.col("n_repeat_words"))
    chance = NOISE / F.sqrt(F.greatest("n_bytes", F.lit(1)))
    usual = F.col("surprise").between(F.col("low") - chance, F.col("high") + chance)
    return scores.join(allowed, F.col("lang") == F.col("band_lang"), "left").select(
        "doc_id", *MEASURES, failed.alias("base_failed"), F.exp("surprise").alias("perplexity"),
        (~failed & F.coalesce(usual, F.lit(True))).alias("kept"), "text_hash")


def with_good_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the quality rules reject, each row judged by its own text."""
    return without(docs, quality_verdicts(docs).filter("not kept"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    return quality_verdicts(documents(spark, folder, "doc_id", "lang", "text"))
