"""Interpolated modified Kneser-Ney models over the bytes of texts, one per language.

Spark counts the byte n-grams of all training texts and turns them into log probabilities and
backoff weights.  The model is a set of shards in the shared checkpoint folder; in each, the
n-grams are sorted by key, so a scoring task looks up a whole batch of texts by binary search
and holds a few shards at a time, however large the model grows.

Byte n-grams rather than word n-grams: nearly every longer word n-gram of a corpus is new, so a
word model would be as large as the corpus and every text would look surprising.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.corpus import release_memory, saved, worker_cache
from hearth.session import scratch_dir

ORDER = 5
# Bytes of text handled at once, n-grams a counting task holds before it passes them on,
# and n-grams in a shard of the model.
BLOCK = 1_000_000
HELD = 2_000_000
SHARD = 1_000_000
# Tasks, and so files, that write one shard.
FILES = 8
# The order of an n-gram stands above its bytes in its key.
ORDER_BIT = 48


def ngrams(texts: list[bytes], pad: int) -> np.ndarray:
    """The ORDER-grams that end at each byte of each text (after ``pad`` zero bytes), packed."""
    zeros = bytes(pad)
    data = np.frombuffer(b"".join(zeros + t for t in texts), np.uint8).astype(np.int64)
    grams = data[: len(data) - ORDER + 1].copy()
    for k in range(1, ORDER):
        grams <<= 8
        grams |= data[k : len(data) - ORDER + 1 + k]
    ends = np.cumsum([pad + len(t) for t in texts])
    keep = np.ones(len(data), bool)
    for k in range(min(pad, ORDER - 1)):
        keep[ends[:-1] + k] = False
    return grams[keep[ORDER - 1 :]]


def blocks(langs: list, texts: list):
    """(language, texts, their rows) of at most BLOCK bytes, or of one longer text."""
    open_: dict = {}
    for row, (lang, text) in enumerate(zip(langs, texts)):
        part = open_.setdefault(lang or "", [[], [], 0])
        data = (text or "").encode("utf-8", "replace")
        if part[0] and part[2] + len(data) > BLOCK:
            yield lang or "", part[0], part[1]
            part[:] = [[], [], 0]
        part[0].append(data)
        part[1].append(row)
        part[2] += len(data)
    for lang, (data, rows, _) in open_.items():
        yield lang, data, rows


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    if counts is None:
        return grams[first], np.diff(first, append=len(grams))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches, wanted):
    held: dict[str, list] = {}

    def summed():
        for lang, parts in held.items():
            grams, counts = _summed(*(np.concatenate(x) for x in zip(*parts)))
            held[lang] = [(grams, counts)]

    def passed_on():
        for lang, [(grams, counts)] in held.items():
            yield pa.record_batch([pa.array([lang] * len(grams), "string"), pa.array(grams), pa.array(counts)],
                                  ["lang", "gram", "n"])
        held.clear()

    size = 0
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        rows = [r for r in rows if wanted is None or wanted(r[1])]
        for lang, texts, _ in blocks([r[0] for r in rows], [r[1] for r in rows]):
            held.setdefault(lang, []).append(_summed(ngrams(texts, ORDER)))
            size += len(held[lang][-1][0])
            if size > HELD:
                summed()
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > HELD // 2:
                    yield from passed_on()
                    size = 0
    summed()
    yield from passed_on()
    release_memory()


def count_ngrams(texts: DataFrame, wanted: Callable[[str | None], bool] | None = None) -> DataFrame:
    """(lang, gram, n) over (lang, text); texts without a language count under ''.

    With ``wanted``, only the texts for which it holds count."""
    counted = texts.select("lang", "text").mapInArrow(lambda batches: _count(batches, wanted), "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """Where a model's shards lie and how many each language has."""

    path: str
    shards: int

    def logs(self, lang: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key: whether the model has it, its log probability and its log backoff weight."""
        if self.shards == 1:
            return _look_up(_shard(f"{self.path}/part={lang.encode().hex()}-0"), keys)
        found = np.zeros(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
        at = keys % self.shards
        for k in np.unique(at):
            here = at == k
            for whole, part in zip(found, _look_up(_shard(f"{self.path}/part={lang.encode().hex()}-{k}"), keys[here])):
                whole[here] = part
        return found


def _look_up(shard, keys):
    own, *values = shard
    at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
    return own[at] == keys, *(v[at] for v in values)


@worker_cache(maxsize=12)
def _shard(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    store, where = FileSystem.from_uri(path)
    if store.get_file_info(where).type == FileType.NotFound:
        return np.array([-1]), np.zeros(1, np.float32), np.zeros(1, np.float32)
    table = pads.dataset(where, filesystem=store, format="parquet").to_table(["key", "p", "b"]).sort_by("key")
    return table["key"].to_numpy(), table["p"].to_numpy().astype(np.float32), table["b"].to_numpy().astype(np.float32)


def _discount(n: str) -> str:
    """SQL for the modified Kneser-Ney discount of a count; plain steps where the counts of
    counts are too few to estimate one."""
    steps = [f"least({i}, greatest(0.1, coalesce({i} - try_divide({i + 1} * y * c{i + 1}, c{i}), {0.5 * i})))"
             for i in (1, 2, 3)]
    return f"CASE {n} WHEN 1 THEN {steps[0]} WHEN 2 THEN {steps[1]} ELSE {steps[2]} END"


def train(texts: DataFrame, wanted: Callable[[str | None], bool] | None = None) -> Model:
    """Fit a model for each language of ``texts`` (lang, text), on the ``wanted`` ones if given."""
    spark = texts.sparkSession
    level, mask = saved(count_ngrams(texts, wanted), "ngrams"), (1 << 8 * ORDER) - 1
    levels = [level]
    for _ in range(ORDER - 1):  # below the top order, how many different bytes come before
        mask >>= 8
        shorter = F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")
        levels.append(saved(levels[-1].groupBy("lang", shorter).agg(F.count("*").alias("n")), "ngrams"))
    lower, rows = None, []
    for order, level in zip(range(1, ORDER + 1), reversed(levels)):
        kinds = level.groupBy("lang").agg(*[F.count_if(F.col("n") == i).alias(f"c{i}") for i in (1, 2, 3, 4)])
        kinds = kinds.withColumn("y", F.expr("coalesce(try_divide(c1, c1 + 2 * c2), 0.5)"))
        cut = level.join(kinds, "lang").withColumn("d", F.expr(_discount("n")))
        cut = cut.select("lang", "gram", F.shiftright("gram", 8).alias("context"), "n", "d")
        contexts = cut.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("d").alias("taken"))
        cut = cut.join(contexts, ["lang", "context"])
        weight = F.col("taken") / F.col("total")
        if lower is None:
            p = (F.col("n") - F.col("d")) / F.col("total") + weight / 257
            rows.append(contexts.select("lang", F.lit(0).cast("long").alias("key"), F.lit(1 / 257).alias("p"), weight.alias("b")))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            below = lower.select(F.col("lang").alias("l"), F.col("gram").alias("g"), F.col("p").alias("q"))
            cut = cut.join(below, (F.col("lang") == F.col("l")) & (shorter == F.col("g")))
            p = (F.col("n") - F.col("d")) / F.col("total") + weight * F.col("q")
            backoff = contexts.select(F.col("lang").alias("l"), F.col("context").alias("g"), weight.alias("b"))
            rows.append(lower.join(backoff, (F.col("lang") == F.col("l")) & (F.col("gram") == F.col("g")), "left")
                        .select("lang", _key(order - 1), "p", F.coalesce("b", F.lit(1.0)).alias("b")))
        lower = saved(cut.select("lang", "gram", p.alias("p")), "ngrams")
    rows.append(lower.select("lang", _key(ORDER), "p", F.lit(1.0).alias("b")))
    model = rows[0]
    for part in rows[1:]:
        model = model.unionByName(part)
    shards = max(1, math.ceil(sum(x.count() for x in levels) / SHARD))
    part = F.concat(F.lower(F.hex(F.encode("lang", "utf-8"))), F.lit("-"), (F.col("key") % shards).cast("string"))
    path = scratch_dir(spark, "language-model")
    (model.select("key", F.log("p").alias("p"), F.log("b").alias("b"), part.alias("part"))
     .repartition("part", F.pmod(F.xxhash64("key"), F.lit(FILES))).write.partitionBy("part").parquet(path))
    return Model(path, shards)


def _key(order: int):
    return (F.col("gram") + F.lit(order << ORDER_BIT)).alias("key")


def log_probability(model: Model, lang: str, grams: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each n-gram after the bytes before it."""
    result, open_, weight = np.zeros(len(grams)), np.arange(len(grams)), np.zeros(len(grams))
    for order in range(ORDER, -1, -1):
        own = grams[open_] & ((1 << 8 * order) - 1)
        seen, p, b = model.logs(lang, own + (order << ORDER_BIT))
        if order == 0:
            result[open_] = weight[open_] + p + b
            break
        result[open_[seen]] = weight[open_[seen]] + p[seen]
        open_, own = open_[~seen], own[~seen]
        if not len(open_):
            break
        if order > 1:
            known, _, b = model.logs(lang, (own >> 8) + ((order - 1) << ORDER_BIT))
            weight[open_] += np.where(known, b, 0)
    return result


def surprise(model: Model, langs: list, texts: list) -> list[float | None]:
    """Mean negative log probability of each text's bytes (the log of its perplexity).

    None for null or empty texts and for languages the model has not seen."""
    out: list[float | None] = [None] * len(texts)
    for lang, data, rows in blocks(langs, texts):
        lengths = np.array([len(t) for t in data])
        if not lengths.any() or not model.logs(lang, np.zeros(1, np.int64))[0].all():
            continue
        logs = log_probability(model, lang, ngrams(data, ORDER - 1))
        sums = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[np.concatenate([[0], np.cumsum(lengths)])])
        for row, n, total in zip(rows, lengths.tolist(), sums.tolist()):
            if n:
                out[row] = -total / n
    release_memory()
    return out
