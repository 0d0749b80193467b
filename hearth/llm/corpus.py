"""Reading corpus tables and keeping intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import ctypes
from functools import lru_cache, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import scratch_dir

# Characters that separate words; everything else belongs to a word.
SPACES = "\x20\x09-\x0d"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents of a corpus folder; ``columns`` limits what is read."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return table.select(*columns) if columns else table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every machine sees: nothing is computed twice
    and a lost executor costs only the step it was running."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """Tells apart documents that share a doc_id; documents equal in both are one and the same."""
    return F.xxhash64("text").alias("text_hash")


def _chosen(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    rows = rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(rows, docs["doc_id"].eqNullSafe(rows["_id"]) & (F.xxhash64(docs["text"]) == rows["_hash"]), how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those in ``rejected`` (doc_id, text_hash), which may have no doc_id or share one with others."""
    return _chosen(docs, rejected, "left_anti")


def only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``docs`` that are in ``wanted`` (doc_id, text_hash)."""
    return _chosen(docs, wanted, "left_semi")


def release_memory() -> None:
    """Give back what the allocators of this Python worker keep of freed memory.

    Spark uses workers again for later jobs, which would have to do with what is left."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
        trim(0)


_caches: list = []


def worker_cache(maxsize: int):
    """Like lru_cache, for what tasks look up.  Python workers outlive a job, so the first use by
    another module frees what the last one held: a worker never keeps two operators' tables."""

    def decorate(function):
        cached = lru_cache(maxsize)(function)

        @wraps(function)
        def call(*args):
            if _caches and _caches[0][0] != function.__module__:
                for _, other in _caches:
                    other.cache_clear()
                _caches.clear()
                release_memory()
            if all(other is not cached for _, other in _caches):
                _caches.append((function.__module__, cached))
            return cached(*args)

        return call

    return decorate
