"""Find and remove long byte strings that occur more than once in a corpus.

A window is any WINDOW bytes of a text.  Of the GRAM-byte strings in a window, the one with the
smallest hash is its anchor, so equal windows have equal anchors at the same place.  Windows in
a row with the same anchor form a stretch, and stretches meet by anchor:

- stretches with equal text repeat as a whole;
- of the rest, one of each text goes to its anchor's task.  There a suffix array over the words
  of the stretches (8 bytes each, counted from the anchor) brings windows together that share
  49 words, and the bytes before and after these decide;
- where more than SORTED different stretches share an anchor, their windows are compared by
  digest instead, which Spark spreads over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved, text_hash
from hearth.llm.spans import cut_out
from hearth.llm.suffix_groups import suffix_array

WINDOW = 400
GRAM = 64
SORTED = 5000
# Words sorted at once, where an anchor has no more.
SORT_WORDS = 200_000
PLACE_BITS = np.uint64(31)
BYTE_HASH = np.random.RandomState(11).randint(1, 2**63, 256, np.uint64) | np.uint64(1)


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, place of the anchor, hash of the anchor) of each stretch of a text."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    grams, width = BYTE_HASH[np.frombuffer(data, np.uint8)], 1
    while width < GRAM:
        factor = BYTE_HASH[width]
        grams = grams[: len(grams) - width] * factor + grams[width:]
        width *= 2
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # Hash above, place below: the smallest is the smallest hash, and the first of equal ones.
    least = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    width, full = 1, WINDOW - GRAM + 1
    while width < full:
        step = min(width, full - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    anchors = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    anchors = anchors[starts]
    return starts, np.diff(starts, append=len(least)), anchors, grams.view(np.int64)[anchors]


def all_stretches(docs: DataFrame) -> DataFrame:
    schema = "doc_id long, text_hash long, start int, windows int, shift int, anchor long, d1 long, d2 long"

    def find(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found, digests = batch.slice(at, 500), [], []
                for text in part.column(2):
                    data = (text.as_py() or "").encode()
                    found.append(stretches(data))
                    digests += [xxhash.xxh3_128_digest(data[a : a + n + WINDOW - 1]) for a, n in zip(found[-1][0].tolist(), found[-1][1].tolist())]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                start, windows, anchor, key = (np.concatenate(c) for c in zip(*found))
                pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.record_batch(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(start, "int32"), pa.array(windows, "int32"),
                     pa.array(anchor - start, "int32"), pa.array(key), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                    ["doc_id", "text_hash", "start", "windows", "shift", "anchor", "d1", "d2"])

    return docs.select(F.col("doc_id").cast("long"), text_hash(), "text").mapInArrow(find, schema)


def repeated_windows(texts: list[bytes], shifts: list[int]) -> list[np.ndarray]:
    """For each stretch, which of its windows occur in another one of ``texts`` as well.

    ``shifts`` are the places of the anchors."""
    words, firsts, at = [], [], 0
    for text, shift in zip(texts, shifts):
        pad = 8 + -shift % 8
        data = bytes(pad) + text + bytes(8 + -(pad + len(text)) % 8)
        words.append(np.frombuffer(data, ">u8"))
        firsts.append(8 * at + pad)
        at += len(words[-1])
    words = np.concatenate(words).astype(np.uint64)
    order = np.array(suffix_array((np.unique(words, return_inverse=True)[1] + 1).tolist()))
    inner, same = WINDOW // 8 - 1, np.ones(len(order), bool)
    padded = np.concatenate([words, np.zeros(inner, np.uint64)])
    for k in range(inner):  # does the suffix begin with the same words as the one before it?
        own = padded[order + k]
        same[1:] &= own[1:] == own[:-1]
    same[0] = False
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(~same)
    counts = [len(t) - WINDOW + 1 for t in texts]
    place = np.repeat(np.array(firsts) - np.cumsum([0, *counts[:-1]]), counts) + np.arange(sum(counts))
    word, head = -(-place // 8), (-place % 8).astype(np.uint64)
    before = words[word - 1] & ((np.uint64(1) << np.uint64(8) * head) - np.uint64(1))
    after = words[word + inner] >> np.uint64(8) * head
    keys = np.lexsort((after, before, head, group[word]))
    equal = np.ones(len(keys) - 1, bool)
    for k in (group[word], head, before, after):
        equal &= k[keys[1:]] == k[keys[:-1]]
    found = np.zeros(len(keys), bool)
    found[keys[1:]] |= equal
    found[keys[:-1]] |= equal
    return np.split(found, np.cumsum(counts)[:-1])


def _covered(found: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Bytes covered by the windows marked in a stretch that starts at ``start``."""
    edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).tolist()
    return [(start + a, start + b - 1 + WINDOW) for a, b in zip(edges[::2], edges[1::2])]


def _sorted_matches(batches):
    """Spans of repeated windows, from stretches that arrive in order of their anchor."""
    held, size, last = [], 0, None

    def spans():
        found = repeated_windows([r["bytes"] for r in held], [r["shift"] for r in held]) if len(held) > 1 else []
        rows = [{"doc_id": r["doc_id"], "text_hash": r["text_hash"], "start": a, "end": b}
                for r, f in zip(held, found) for a, b in _covered(f, r["start"])]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", "int64"), ("text_hash", "int64"), ("start", "int64"), ("end", "int64")]))

    for batch in batches:
        for row in batch.to_pylist():
            if size > SORT_WORDS and row["anchor"] != last:
                yield spans()
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"]) // 8
            last = row["anchor"]
    yield spans()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end): spans that cover every repeated window of ``docs``."""
    place, span = ["doc_id", "text_hash", "start"], ["doc_id", "text_hash", "start", "end"]
    found = saved(all_stretches(docs), "stretches")
    often = found.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("uses")).filter("uses > 1")
    often = saved(often, "shared-anchors")  # as a table, so that Spark may split the stretches of a frequent anchor
    shared = saved(found.join(often, F.col("anchor") == F.col("a")).drop("a", "uses"), "shared-stretches")
    texts = shared.groupBy("anchor", "d1", "d2").agg(F.count("*").alias("copies"), F.min(F.struct(*place, "windows", "shift")).alias("one"))
    texts = saved(texts, "stretch-texts")
    copied = texts.filter("copies > 1").select(F.col("anchor").alias("a"), F.col("d1").alias("e1"), F.col("d2").alias("e2"))
    whole = shared.join(copied, (F.col("anchor") == F.col("a")) & (F.col("d1") == F.col("e1")) & (F.col("d2") == F.col("e2")))
    whole = whole.select("doc_id", "text_hash", F.col("start").cast("long"), (F.col("start") + F.col("windows") + WINDOW - 1).cast("long").alias("end"))

    kinds = texts.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("kinds")).filter("kinds > 1")
    mixed = texts.join(kinds, F.col("anchor") == F.col("a")).select("anchor", "kinds", "one.*")
    needed = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("anchor", "kinds", "start", "windows", "shift")).alias("s"))
    own = docs.select(F.col("doc_id").cast("long"), text_hash(), F.encode("text", "utf-8").alias("data")).join(
        needed, F.col("text_hash").eqNullSafe(F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    pieces = own.select("doc_id", "text_hash", "data", F.explode("s").alias("s")).select(
        "doc_id", "text_hash", "s.*", F.substring("data", F.col("s.start") + 1, F.col("s.windows") + WINDOW - 1).alias("bytes"))
    pieces = saved(pieces.distinct(), "stretch-bytes")
    few = pieces.filter(F.col("kinds") <= SORTED).select(*place, "anchor", "shift", "bytes")
    alike = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sorted_matches, "doc_id long, text_hash long, start long, end long")
    # Too many for one task: each window by its own digest.
    at = F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    windows = pieces.filter(F.col("kinds") > SORTED).select(*place, "bytes", at.alias("at"))
    window = F.substring("bytes", F.col("at") + 1, WINDOW)
    windows = windows.select("doc_id", "text_hash", (F.col("start") + F.col("at")).cast("long").alias("start"),
                             F.xxhash64(window).alias("d1"), F.xxhash64(F.lit(1), window).alias("d2"))
    twice = windows.groupBy(F.col("d1").alias("e1"), F.col("d2").alias("e2")).agg(F.count("*").alias("n")).filter("n > 1")
    crowded = windows.join(twice, (F.col("d1") == F.col("e1")) & (F.col("d2") == F.col("e2"))).withColumn("end", F.col("start") + WINDOW)
    return whole.select(span).unionByName(alike).unionByName(crowded.select(span))


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each of ``docs`` (doc_id, text).

    Every byte goes that lies in a WINDOW-byte string found elsewhere too, in another document
    or the same one; no copy stays.  Null texts count as empty.  Repeated rows are copies of
    each other."""
    return cut_out(docs, saved(repeated_spans(docs), "repeated-spans"))


def corpus_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without repeated text: counts, a digest of what is left, and what is left as text.

    Where a cut divides a character, the text shows U+FFFD; the digest is of the bytes."""
    found = without_repeated_text(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
