"""How the tokens of two tokenizers line up over a corpus, and which pairs of tokens mostly meet.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the text is cut
into groups; tokens of one group are linked.  A pair of token ids counts once for each document
that holds it linked, which tells the usual partner of a token from a chance one.

Copies are frequent in a corpus, so the documents are first shuffled by their full text and each
different text is aligned once; its pairs then count as often as the text occurs, and its figures
are joined back to the documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.byte_pairs import TokenBytes
from hearth.llm.corpus import documents, saved, worker_cache
from hearth.llm.lookup import lookup_table

# Pieces of text whose alignment a Python worker remembers.
REMEMBERED = 300_000
# Characters or pairs handled at once.
BLOCK = 1_000_000
# Words can be encoded on their own where every space starts one; elsewhere, only a space after
# other than white space and before a word is a border for both tokenizers.
UNSAFE_SPACE = re.compile(r"\s | \Z")
SAFE_SPACE = re.compile(r"(?<=\S)(?= +\S)")
# An id of the second tokenizer takes the lower bits of a pair.
PAIR_BITS = 24
# Stands for a piece that a tokenizer changes.
CHANGED = (0,)

ALIGNED = ("text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, links array<int>")


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the piece vocabulary used unless others are named, in $TOKENIZER_DIR."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def counted(ids: list[int]) -> list[tuple[int, int]]:
    return [(ids[0], 1)] if len(ids) == 1 else list(Counter(ids).items())


class Aligner:
    """Encodes and aligns texts piece by piece, and remembers the pieces.

    ``byte_file`` names a byte-level vocabulary of the tokenizers library, ``piece_file`` a
    sentencepiece model that puts a space before the text and changes nothing else."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        table = TokenBytes(byte_file)
        edges = table.starts.tolist()
        data = table.data.tobytes()
        self.first_bytes = [data[a:b] for a, b in zip(edges, edges[1:])]
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode()
                             for i, n in enumerate(names)]
        self.known: dict[str, tuple] = {}

    def learn(self, pieces: list[str]) -> None:
        firsts = self.first.encode_batch_fast(pieces, add_special_tokens=False)
        seconds = self.second.encode([p[1:] for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, firsts, seconds):
            self.known[piece] = self.align(piece.encode(), a.ids, b)

    def align(self, data: bytes, a: list[int], b: list[int]) -> tuple:
        """(n_a, n_b, n_groups, n_links, groups, pairs, links) of a piece; CHANGED if the tokens spell something else."""
        own, other = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(own) != data or b"".join(other) != data:
            return CHANGED
        groups, pairs, n_links, i, j = [], {}, 0, 0, 0
        while i < len(a):
            k, m, x, y = i + 1, j + 1, len(own[i]), len(other[j])
            while x != y:
                if x < y:
                    x += len(own[k])
                    k += 1
                else:
                    y += len(other[m])
                    m += 1
            if k - i == m - j == 1:
                pair = a[i] << PAIR_BITS | b[j]
                pairs[pair] = pairs.get(pair, 0) + 1
                groups.append(f"{a[i]}|{b[j]}")
            else:
                seconds = counted(b[j:m])
                for first, n in counted(a[i:k]):
                    for second, times in seconds:
                        pair = first << PAIR_BITS | second
                        pairs[pair] = pairs.get(pair, 0) + n * times
                groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            n_links += (k - i) * (m - j)
            i, j = k, m
        return (len(a), len(b), len(groups), n_links, ";".join(groups),
                array("q", pairs).tobytes(), array("i", pairs.values()).tobytes())

    def __call__(self, texts: list[str | None]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups, pairs, links) of each text.

        A text that is null or empty, or that a tokenizer changes, has no tokens."""
        cut, known = [], self.known
        for text in texts:
            spaced = " " + (text or "")
            pieces = SAFE_SPACE.split(spaced) if UNSAFE_SPACE.search(spaced) else [" " + w for w in spaced[1:].split(" ")]
            cut.append((pieces if text else [], [known.get(p) for p in pieces] if text else []))
        self.learn(list(dict.fromkeys(p for pieces, found in cut if None in found for p, f in zip(pieces, found) if f is None)))
        out = []
        for pieces, found in cut:
            if None in found:
                found = [known[p] for p in pieces]
            if not found or CHANGED in found:
                out.append((0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)))
                continue
            *sums, groups, pairs, links = zip(*found)
            pairs, links = np.frombuffer(b"".join(pairs), np.int64), np.frombuffer(b"".join(links), np.int32)
            order = np.argsort(pairs)
            pairs = pairs[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            out.append((*map(sum, sums), ";".join(groups), pairs[first], np.add.reduceat(links[order], first, dtype=np.int32)))
        while len(known) > REMEMBERED:
            known.popitem()
        return out


@worker_cache(1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner that the tasks of one Python worker share."""
    return Aligner(byte_file, piece_file)
def aligned(texts: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Each different text of ``texts`` (text) aligned once; see ALIGNED for the columns.

    ``groups`` lists the ids that each group holds, as 'a1,a2|b1;a3|b2,b3'; ``pairs`` and ``links``
    give the linked pairs of ids and how often each is linked in the text."""
    files = tokenizers or default_tokenizers()
    names = [c.split(" ")[0] for c in ALIGNED.split(", ")]

    def align(batches):
        own = aligner(*files)
        for batch in batches:
            for part in _parts(batch, pc.utf8_length(batch.column("text")).to_pylist()):
                columns = list(zip(*own(part.column("text").to_pylist()))) or [()] * 7
                yield pa.record_batch([part.column("text_hash"), part.column("copies"), *(pa.array(c, "int64") for c in columns[:4]),
                                       pa.array(columns[4], "string"), pa.array(columns[5], pa.list_(pa.int64())),
                                       pa.array(columns[6], pa.list_(pa.int32()))], names)

    different = texts.filter(F.octet_length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    return different.select("text", text_hash(), "copies").mapInArrow(align, ALIGNED)


def text_hash() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_hash")


def _parts(batch: pa.RecordBatch, sizes: list[int]) -> list[pa.RecordBatch]:
    """``batch`` in slices of BLOCK at most by the ``sizes`` of its rows, or of one larger row."""
    cuts, total = [0], 0
    for row, size in enumerate(sizes):
        total += size
        if total > BLOCK and row > cuts[-1]:
            cuts.append(row)
            total = size
    return [batch.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]


def pair_counts(texts: DataFrame) -> DataFrame:
    """(pair, documents, best) over all texts that aligned() gives.

    ``documents`` tells how many hold the pair linked, ``best`` whether no other partner of its
    first id has more."""
    counted = texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    # One partition holds the partners of one id: never more than the second vocabulary.
    partners = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    return counted.select("pair", "documents", (F.col("documents") == F.max("documents").over(partners)).alias("best"))


def rated(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """(text_hash, n_best, count_sum) of each text: its links whose pair is the best for its first
    id, and the documents of all its links' pairs summed up.

    The texts stay where they are and look the counts up."""
    usual = lookup_table(counts)

    def rate(batches):
        for batch in batches:
            for part in _parts(batch, batch.column("pairs").value_lengths().to_pylist()):
                pairs, links = (part.column(c).flatten().to_numpy() for c in ("pairs", "links"))
                _, found, best = usual.find(pairs)
                ends = np.concatenate([[0], np.cumsum(part.column("pairs").value_lengths().to_numpy())])
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (links * best, links * found)]
                yield pa.record_batch([part.column("text_hash"), *map(pa.array, sums)], ["text_hash", "n_best", "count_sum"])

    return texts.select("text_hash", "pairs", "links").mapInArrow(rate, "text_hash binary, n_best long, count_sum long")


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How both tokenizers' tokens line up in each document, and how usual their links are.

    One row comes back for each row of the table.  Documents without text, and those that a
    tokenizer changes, have no tokens: their figures are zero."""
    docs = documents(spark, folder, "doc_id", "text")
    texts = aligned(docs).withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256))).drop("groups")
    texts = saved(texts, "aligned-texts")
    measures = texts.drop("copies", "pairs", "links").join(rated(texts, pair_counts(texts)), "text_hash")
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", text_hash()).join(measures, "text_hash", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
