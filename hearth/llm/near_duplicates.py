"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in all but ``radius`` of any
disjoint blocks of bits.  Every fingerprint is therefore sent to one shard for each choice of
``KEPT_BLOCKS`` blocks, and only fingerprints equal in those blocks meet.  Each shard's
fingerprints form a BK-tree (children keyed by their distance to the parent), and a search
follows only edges within the radius.  Trees stay where their shard is: sending them to every
executor would need memory that grows with the corpus.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.corpus import SPACES, documents, only, saved, text_hash, without

WORD = re.compile(f"[^{SPACES}]+".encode())
SEED = 42
KEPT_BLOCKS = 3
# Fingerprints in one tree; a fuller shard is searched as pairs of such parts.
TREE_SIZE = 2000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as an unsigned 64-bit integer; 0 for a text without words."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1 :] or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits): each document's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", text_hash(), bits("text").alias("bits"))


class BKTree:
    """Integers under Hamming distance; a node is [value, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while d := (value ^ node[0]).bit_count():
            if d not in node[1]:
                node[1][d] = [value, {}]
                return
            node = node[1][d]

    def within(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            node = todo.pop()
            d = (value ^ node[0]).bit_count()
            if d <= radius:
                found.append(node[0])
            todo += [c for e in range(d - radius, d + radius + 1) if (c := node[1].get(e))]
        return found


def spanning_links(first: list[int], second: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by distances up to ``radius``.

    Compares the values of ``first`` with each other, or with those of ``second`` if it has any.
    At most one link per value is returned."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    tree, links = BKTree(), []
    if second:
        for x in first:
            tree.add(x)
    for x in second or first:
        for y in tree.within(x, radius):
            a, b = top(x), top(y)
            if a != b:
                parent[a] = b
                links.append((x, y))
        if not second:
            tree.add(x)
    return links


def fingerprint_links(values: DataFrame, radius: int = 2) -> DataFrame:
    """(u, v) links between distinct ``bits`` that leave no near pair in separate components."""
    blocks = KEPT_BLOCKS + radius
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        int(np.uint64(sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept)).astype(np.int64))
        for kept in combinations(range(blocks), KEPT_BLOCKS)
    ]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("n"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                                 for i, m in enumerate(masks)]))
    sent = values.select("bits", shards.alias("shard")).select("bits", "shard.*")
    sizes = sent.groupBy(F.col("n").alias("n2"), F.col("key").alias("key2")).agg(F.count("*").alias("size"))
    met = sent.join(sizes.filter("size > 1"), (F.col("n") == F.col("n2")) & (F.col("key") == F.col("key2")))
    parts = F.ceil(F.col("size") / TREE_SIZE)
    met = met.withColumn("own", F.pmod(F.xxhash64("bits"), parts))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    groups = met.groupBy("n", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("bits"))).alias("first"),
        F.collect_list(F.when(F.col("own") > F.col("other"), F.col("bits"))).alias("second"))

    def search(batches):
        for batch in batches:
            links = []
            for a, b, one, two in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if a == b or two:
                    links += spanning_links([x % 2**64 for x in one], [x % 2**64 for x in two], radius)
            both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["u", "v"])

    return groups.select("a", "b", "first", "second").mapInArrow(search, "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, first): the smallest doc_id reachable over near fingerprints.

    Documents without words (null, empty or blank text) share fingerprint zero and link like any
    other.  Shorter texts than a shingle count as one shingle.  Rows without a doc_id get a
    group too, but never name it; an empty table gives an empty result.  ``first`` marks the document
    that stands for its group: the one of component_id or, if no row has an id, of the smallest text
    hash.  Where that row is repeated, all its copies are marked."""
    marked = saved(with_fingerprint(docs, shingle), "fingerprints")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    values = saved(marked.groupBy("bits").agg(least.alias("least")), "fingerprint-values")
    roots = connected_components(fingerprint_links(values, radius))
    rooted = values.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy(F.col("root").alias("r")).agg(F.min("least").alias("first"))
    named = saved(rooted.join(least, F.col("root") == F.col("r")).select(F.col("bits").alias("b"), "first"),
                  "fingerprint-groups")
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return marked.join(named, F.col("bits") == F.col("b")).select(
        "doc_id", hexed, F.col("first.doc_id").alias("component_id"), "text_hash", first.alias("first"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the document of the smallest doc_id.

    Where that very row comes several times, one of its copies stays."""
    groups = saved(near_duplicate_groups(docs, shingle, radius).select("doc_id", "text_hash", "first"), "near-duplicates")
    repeated = saved(groups.filter("first").groupBy("doc_id", "text_hash").count().filter("count > 1").drop("count"), "repeated-rows")
    gone = groups.filter("not first").drop("first").unionByName(repeated)
    return without(docs, gone).unionByName(only(docs, repeated).dropDuplicates(["doc_id", "text"]))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(documents(spark, folder, "doc_id", "text"))
