"""Batches of token sequences of similar length, with as little padding as possible.

The lengths of all sequences form one histogram, bounded by the longest sequence allowed.
Dynamic programming over it finds the bucket lengths that need the least padding in total.
Inside a bucket every batch holds as many sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved
from hearth.llm.tokens import default_tokenizer, encoder
from hearth.operators.numbering import number_rows

MAX_LENGTH = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536
# Sequences numbered together.
GROUP_ROWS = 100_000


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths such that padding every sequence to the next one adds least."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()])])
    padded, cuts = lengths * counts[1:], []
    for _ in range(min(buckets, len(lengths)) - 1):
        # padded[j]: tokens of the sequences up to length j; the last bucket starts after length i.
        rows = [padded[:j] + lengths[j] * (counts[j + 1] - counts[1 : j + 1]) for j in range(1, len(lengths))]
        best = [int(np.argmin(r)) for r in rows]
        better = np.concatenate([padded[:1], [r[i] for r, i in zip(rows, best)]])
        cuts.append(np.where(better < padded, [0, *best], -1))
        padded = np.minimum(better, padded)
    chosen, at = [], len(lengths) - 1
    for cut in [*reversed(cuts), None]:
        if cut is not None and cut[at] < 0:
            continue
        chosen.append(int(lengths[at]))
        if cut is None:
            break
        at = int(cut[at])
    return chosen[::-1]


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_tokens): the ids of each text and one end id."""
    tokenizer = tokenizer or default_tokenizer()

    def count(batches):
        encode = encoder(tokenizer)
        for batch in batches:
            sizes = [len(encode([t.as_py()])[0]) // encode.width + 1 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0).cast("int64"), pa.array(sizes, "int64")], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def packed(lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, start, length, bucket_length, batch, place) for ``lengths`` (doc_id, n_tokens).

    Documents longer than ``max_length`` are cut into sequences of that length and a rest; every
    token lies in exactly one sequence.  Documents without tokens have no sequence.  Repeated
    rows are packed each.  Batches are numbered from 0 inside their bucket."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_length).cast("long"))
    pieces = lengths.filter("n_tokens > 0").select("doc_id", "n_tokens", F.explode(starts).alias("start"))
    pieces = saved(pieces.select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length)).alias("length")), "sequences")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # max_length rows at most
    ends = bucket_lengths(histogram, buckets)
    bucket = F.coalesce(*(F.when(F.col("length") <= n, n) for n in ends)) if ends else F.lit(max_length)
    groups = sum(histogram.values()) // GROUP_ROWS + 1
    row = F.monotonically_increasing_id()
    placed = pieces.select("*", bucket.cast("long").alias("bucket_length"), row.alias("row"))
    numbered = number_rows(placed, ["bucket_length"], [F.col("row")], F.pmod(F.xxhash64("row"), F.lit(groups)))
    fits = F.floor(F.lit(batch_tokens) / F.col("bucket_length"))
    fits = F.greatest(fits, F.lit(1))
    return numbered.select("doc_id", "start", "length", "bucket_length", F.floor(F.col("_rn") / fits).alias("batch"),
                           (F.col("_rn") % fits).alias("place"))


def corpus_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token sequences of the whole corpus into batches."""
    return packed(token_counts(documents(spark, folder, "doc_id", "text")))
