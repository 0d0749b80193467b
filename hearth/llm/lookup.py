"""Looking up many keys in a table that grows with the corpus, without a shuffle.

The table lies in the shared folder in shards, each sorted by key.  A task looks up a whole batch
of keys in one shard after the other and holds a few shards at most, however many there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.dataset as pads
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.corpus import saved, worker_cache
from hearth.session import scratch_dir

SHARD = 2_000_000


@dataclass(frozen=True)
class Lookup:
    """Where the shards lie, and the columns of the table: its key first, then its values."""

    path: str
    shards: int
    columns: tuple[str, ...]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each key, whether the table has it, and its values (0 if not)."""
        found = [np.zeros(len(keys), bool), *(np.zeros(len(keys), np.int64) for _ in self.columns[1:])]
        at = keys % self.shards
        for k in range(self.shards):
            here = np.flatnonzero(at == k)
            own, *values = _shard(f"{self.path}/shard={k}", self.columns) if len(here) else [()]
            if len(own):
                place = np.minimum(np.searchsorted(own, keys[here]), len(own) - 1)
                known = own[place] == keys[here]
                found[0][here] = known
                for whole, part in zip(found[1:], values):
                    whole[here] = np.where(known, part[place], 0)
        return tuple(found)


@worker_cache(maxsize=4)
def _shard(path: str, columns: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    store, where = FileSystem.from_uri(path)
    if store.get_file_info(where).type == FileType.NotFound:
        return tuple(np.zeros(0, np.int64) for _ in columns)
    table = pads.dataset(where, filesystem=store, format="parquet").to_table([*columns]).sort_by(columns[0])
    return tuple(c.to_numpy() for c in table.columns)


def lookup_table(table: DataFrame) -> Lookup:
    """Store ``table`` (a unique long key, then values that fit a long) for lookups."""
    key, *_ = table.columns
    table, path = saved(table, "lookup"), scratch_dir(table.sparkSession, "lookup-shards")
    shards = max(1, math.ceil(table.count() / SHARD))
    table.withColumn("shard", F.pmod(key, F.lit(shards))).repartition("shard").write.partitionBy("shard").parquet(path)
    return Lookup(path, shards, tuple(table.columns))
