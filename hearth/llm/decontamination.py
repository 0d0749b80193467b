"""Find benchmark items that leaked into documents, with a few typing errors allowed.

An item with k errors at most, cut into k + 1 pieces, has one piece left without an error.  So
documents are searched for all pieces at once (an Aho-Corasick automaton), and only around a
piece that occurs is the whole item compared, by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from functools import reduce

import ahocorasick
import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, saved, text_hash, without, worker_cache
from hearth.session import scratch_dir

# Errors allowed per character of an item.
ERROR_RATE = 0.05
# Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 20_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_end(item: str, text: str, start: int, end: int) -> tuple[int, int]:
    """(edit distance, end) of the closest match of ``item`` within ``text[start:end]``."""
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, start)
    for at in range(start, end):
        same = bits.get(text[at], 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1, less << 1
        same |= down
        up, down = full & (less | ~(same | more)), more & same & full
        if distance < best[0]:
            best = (distance, at + 1)
    return best


class ItemSearch:
    """Searches texts for a set of (key, normalised item)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = items
        self.errors = [int(len(t) * error_rate) for _, t in items]
        self.pieces = ahocorasick.Automaton()
        for n, (_, item) in enumerate(items):
            cuts = [len(item) * i // (self.errors[n] + 1) for i in range(self.errors[n] + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.pieces.get(item[a:b], None) or self.pieces.add_word(item[a:b], [])
                self.pieces.get(item[a:b]).append((n, b))
        self.pieces.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """(key, distance, end) of the best match of each item found in a normalised text."""
        places: dict[int, list[int]] = {}
        for end, uses in self.pieces.iter(text):
            for n, offset in uses:
                places.setdefault(n, []).append(end + 1 - offset)
        found = []
        for n, starts in places.items():
            key, item = self.items[n]
            k, best, begin, stop = self.errors[n], (len(item) + 1, 0), None, 0
            for s in [*sorted(set(starts)), None]:
                if s is not None and text.startswith(item, max(s, 0)):
                    best = min(best, (0, s + len(item)))
                    break
                if begin is not None and (s is None or s - k > stop):
                    best = min(best, best_end(item, text, begin, stop))
                    begin = None
                if s is not None:
                    begin = max(0, s - k) if begin is None else begin
                    stop = min(len(text), s + len(item) + k)
            if best[0] <= k:
                found.append((key, *best))
        return found


@worker_cache(maxsize=1)
def _search(path: str, error_rate: float) -> ItemSearch:
    """The search for the items stored at ``path``, kept by a worker for its next tasks."""
    store, where = FileSystem.from_uri(path)
    rows = pads.dataset(where, filesystem=store, format="parquet").to_table(["item_id", "text"]).to_pylist()
    return ItemSearch([(r["item_id"], t) for r in rows if (t := normalised(r["text"]))], error_rate)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, distance, end, text_hash) for each ``benchmark`` (item_id, text) item in a document.

    Case and white space do not count; ``end`` is a position in the text so normalised.  An item
    found several times in a document gives its closest match; repeated documents and items give
    theirs each.  Null and empty texts and items match nothing.  Tasks read the benchmark from the
    shared folder; one too large for one search is split over several passes."""
    path = scratch_dir(docs.sparkSession, "benchmark")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_CHARS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("part")
    items = benchmark.filter("trim(text) <> ''").select(F.col("item_id").cast("long"), "text", part)
    items.repartition("part").write.partitionBy("part").parquet(path)

    def matches(part: int) -> DataFrame:
        def search(batches):
            find = _search(f"{path}/part={part}", error_rate)
            for batch in batches:
                rows = [(doc.as_py(), *match, hash_.as_py()) for doc, text, hash_ in zip(*batch.columns) for match in find(normalised(text.as_py()))]
                yield pa.record_batch([pa.array(c, "int64") for c in zip(*rows)] or [pa.array([], "int64")] * 5,
                                      ["doc_id", "item_id", "distance", "end", "text_hash"])

        return docs.select("doc_id", "text", text_hash()).mapInArrow(search, "doc_id long, item_id long, distance long, end long, text_hash long")

    parts = [r.part for r in docs.sparkSession.read.schema("part long").parquet(path).distinct().collect()] if size else []
    if not parts:
        return docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("item_id", "distance", "end", "text_hash"))).limit(0)
    return reduce(DataFrame.unionByName, map(matches, sorted(parts)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return without(docs, saved(benchmark_matches(docs, benchmark), "leaks"))


def corpus_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents of the corpus."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(documents(spark, folder, "doc_id", "text"), benchmark)
