"""Cutting byte spans out of documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.corpus import text_hash


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def cut_out(docs: DataFrame, spans: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``docs`` without the bytes in ``spans``.

    ``spans`` (doc_id, text_hash, start, end) may overlap; once merged, those of under ``least``
    bytes stay.  ``kept`` is binary, as a cut can divide a character."""

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data, own = (text.as_py() or "").encode(), own.as_py() or []
            gone = [(a, b) for a, b in merged([(s["start"], s["end"]) for s in own]) if b - a >= least]
            edges = [0, *(x for s in gone for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(gone), kept))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, "int64") for c in columns[:3]), pa.array(columns[3], "binary")],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    own = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    texts = docs.select("doc_id", "text", text_hash())
    here = texts["text_hash"].eqNullSafe(own["_hash"]) & texts["doc_id"].eqNullSafe(own["_id"])
    return texts.join(own, here, "left").select("doc_id", cut("text", "_spans").alias("c")).select("doc_id", "c.*")
