"""Quality classifier: how surprising a text is to a language model of trusted texts.

Each language has two models, from the two halves of its trusted documents, and a document is scored
by the one that has not seen it.  All trusted documents thus say both what good text is like and how
surprising it is; documents beyond that are classed as poor.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved
from hearth.llm.kneser_ney import surprise, train
from hearth.llm.lookup import lookup_table
from hearth.llm.quality_rules import half

# Share of trusted texts that may lie below and above a language's limits.
TAIL = 0.01


def classify_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, good) for each of ``docs`` (doc_id, lang, text).

    ``trusted`` (doc_id) names documents known to be good.  Null and empty texts have no
    perplexity and are not good.  A document is not judged (a null verdict) if its language has no
    trusted texts in the other half.  Repeated rows get equal verdicts."""
    ids = lookup_table(trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).filter("trusted_id IS NOT NULL").distinct())

    # Looked up by the tasks: a join would move every text to find the trusted ones.
    @F.arrow_udf("boolean")
    def is_trusted(doc_ids: pa.Array) -> pa.Array:
        return pa.array(ids.find(doc_ids.fill_null(0).to_numpy(zero_copy_only=False))[0] & doc_ids.is_valid().to_numpy(zero_copy_only=False))

    texts = docs.select("doc_id", "lang", "text")
    model = train(texts.filter(is_trusted(F.col("doc_id").cast("long"))).select(half(other=False), "text"))

    @F.arrow_udf("double")
    def score(langs: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(surprise(model, langs.to_pylist(), texts.to_pylist()), "float64")

    lang = F.coalesce("lang", F.lit("")).alias("lang")
    scores = saved(texts.select("doc_id", lang, (F.octet_length("text") > 0).alias("filled"), score(half(other=True), "text").alias("surprise")),
                   "perplexity")
    ends = F.percentile_approx("surprise", F.array(F.lit(TAIL), F.lit(1 - TAIL)), 10000).alias("ends")
    limits = scores.filter(is_trusted(F.col("doc_id").cast("long"))).groupBy(F.col("lang").alias("limit_lang")).agg(ends)
    # A table of a few languages: Spark sees its size and need not shuffle the scores.
    limited = scores.join(saved(limits, "perplexity-limits"), F.col("lang") == F.col("limit_lang"), "left")
    good = F.when(~F.coalesce("filled", F.lit(False)), False).otherwise(F.col("surprise").between(F.col("ends")[0], F.col("ends")[1]))
    return limited.select("doc_id", "lang", F.exp("surprise").alias("perplexity"), good.alias("good"))


def corpus_quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class every document of the corpus by a model of the documents labelled as good."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return classify_quality(documents(spark, folder, "doc_id", "lang", "text"), labels.filter("quality = 1"))
