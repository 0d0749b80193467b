"""Remove repeated passages by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a chunk ends, so the same passage is
cut alike wherever it stands, and text inserted before it moves no cut but the nearest.  Chunks
are compared by digest.  All but the first copy of a chunk go, where chunks in a row that are
copies make up a passage; single short chunks that recur by chance stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved, text_hash
from hearth.llm.lookup import lookup_table
from hearth.llm.spans import cut_out

# A cut is possible after one byte in CUT_EVERY, at least MIN_CHUNK bytes after the last.
# Chunks at the ends of a passage never match, so they must be short beside MIN_PASSAGE.
CUT_EVERY = 16
MIN_CHUNK = 12
# Bytes of copied chunks in a row that make up a passage.
MIN_PASSAGE = 150
GEAR = np.random.RandomState(7).randint(0, 2**32, 256, np.uint64).astype(np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    if not data:
        return []
    symbols = np.frombuffer(data, np.uint8)
    rolling = GEAR[symbols]
    for step in (1, 2, 4, 8, 16):  # each byte counts half as much as the one after it
        longer = rolling.copy()
        longer[step:] += rolling[:-step] << np.uint32(step)
        rolling = longer
    whole = np.append(symbols[1:] & 0xC0 != 0x80, True)  # no cut divides a character
    ends, last = [], 0
    for cut in (np.flatnonzero((rolling < 2**32 // CUT_EVERY) & whole) + 1).tolist():
        if cut - last >= MIN_CHUNK:
            ends.append(cut)
            last = cut
    return ends if last == len(data) else [*ends, len(data)]


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, ends, digests, checks): one row for each text, with its chunks.

    ``digests`` holds 64 bits of each chunk's digest, ``checks`` another 32."""
    schema = "doc_id long, text_hash long, ends array<int>, digests array<long>, checks array<int>"

    def split(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ends, digests = [], []
                for text in part.column(2):
                    data = (text.as_py() or "").encode()
                    ends.append(chunk_ends(data))
                    digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip([0, *ends[-1]], ends[-1])]
                lists = np.concatenate([[0], np.cumsum([len(e) for e in ends])]).astype(np.int32)
                both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                columns = [np.array([e for own in ends for e in own], np.int32), both[:, 0].copy(), both[:, 1].astype(np.int32)]
                yield pa.record_batch([*part.columns[:2], *(pa.ListArray.from_arrays(lists, c) for c in columns)],
                                      ["doc_id", "text_hash", "ends", "digests", "checks"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(), "text")
    return rows.mapInArrow(split, schema)


def frequent_chunks(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, digest, check): the chunks whose digest comes twice or more.

    Most chunks come once.  Their digests alone are counted, and the texts then look up which ones
    to give out, so that few chunks are shuffled with their places."""
    counted = texts.select(F.explode("digests").alias("digest")).groupBy("digest").agg(F.count("*").alias("n"))
    twice = lookup_table(counted.filter("n > 1").select("digest"))
    names = ["doc_id", "text_hash", "start", "end", "digest", "check"]

    def chosen(batches):
        for batch in batches:
            sizes = batch.column("digests").value_lengths().to_numpy()
            ends, digests, checks = (batch.column(c).flatten().to_numpy() for c in ("ends", "digests", "checks"))
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            firsts = np.cumsum(sizes) - sizes
            starts[firsts[sizes > 0]] = 0
            here = np.flatnonzero(twice.find(digests)[0])
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes)[here])
            yield pa.record_batch([*(batch.column(c).take(rows) for c in names[:2]), pa.array(starts[here], "int32"), pa.array(ends[here]),
                                   pa.array(digests[here]), pa.array(checks[here])], names)

    return texts.mapInArrow(chosen, "doc_id long, text_hash long, start int, end int, digest long, check int")


def without_repeated_chunks(docs: DataFrame, least: int = MIN_PASSAGE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each of ``docs`` (doc_id, text).

    The first copy, by doc_id and place, stays.  Rows equal in doc_id and text are one document
    and lose nothing to each other.  Null texts count as empty."""
    found = saved(frequent_chunks(saved(chunks(docs), "chunks")), "frequent-chunks")
    place = F.struct("doc_id", "text_hash", "start")
    copied = found.groupBy("digest", "check").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    copied = saved(copied.select(F.col("digest").alias("d"), F.col("check").alias("c"), "first"), "copied-chunks")
    copies = found.join(copied, (F.col("digest") == F.col("d")) & (F.col("check") == F.col("c"))).filter(~place.eqNullSafe(F.col("first")))
    return cut_out(docs, copies.select("doc_id", "text_hash", "start", "end"), least)


def corpus_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without passages that an earlier document already has."""
    found = without_repeated_chunks(documents(spark, folder, "doc_id", "text"))
    return found.withColumn("text", F.decode("kept", "utf-8")).drop("kept")
