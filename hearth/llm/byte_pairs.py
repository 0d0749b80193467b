"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs in order of rank takes a queue and many steps a word.  The same ids come out of a
search from left to right: take the longest token that starts here, as an Aho-Corasick automaton
finds it, and keep it if merging would leave a border between it and the token before.  If it
would not, try the next shorter token, and if none is left, go back one token.  Whether two tokens
can stand side by side depends on these two alone, so the answers are kept in a table.  No place
in the word is given up twice, so the time grows with the word's length and not with its square.
"""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.corpus import documents, worker_cache

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character every version of Unicode has the same letters and digits.
SETTLED = "\u0530"
# Words with their ids, and pairs of tokens with their verdicts, that a Python worker remembers.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 600_000, 500_000
UNSAFE_SPACE = regex.compile(r"\s ")
SAFE_SPACE = regex.compile(r"(?<=\S)(?= )")


def default_tokenizer() -> str:
    """The vocabulary file used unless another is named, in the folder $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves,
    and those from U+0100 on for the rest, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """The tokens of a byte-level vocabulary file, ranked in the order in which they are merged.

    Inside, a token goes by its rank: first the single bytes, then one token for each merge."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        from tokenizers import Tokenizer

        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        spec = vocabulary(path)
        alphabet, numbers = byte_alphabet(), spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        names = [c for c in alphabet if c in numbers] + [a + b for a, b in merges]
        rank = {name: r for r, name in enumerate(names)}
        if len(rank) < len(names):
            raise ValueError("a token that two merges make has no single rank")
        self.alphabet, self.singles = alphabet, len(names) - len(merges)
        self.ids = [numbers[name] for name in names]
        self.sizes = [len(name) for name in names]
        self.halves = [(r, r) for r in range(self.singles)] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {pair: r + self.singles for r, pair in enumerate(self.halves[self.singles:])}
        # The next shorter token that starts alike; a single byte has none.
        self.shorter = [next((rank[n[:k]] for k in range(len(n) - 1, 0, -1) if n[:k] in rank), -1) for n in names]
        # Texts are searched from their end, so that matches that end together start together.
        self.automaton = ahocorasick.Automaton()
        for name, r in rank.items():
            self.automaton.add_word("".join(chr(alphabet[c]) for c in reversed(name)), r)
        self.automaton.make_automaton()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_texts = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def stand_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves a border between them.

        Undo the merges of both, latest first.  The border holds unless, at some moment, the two
        tokens beside it could merge before what comes next on either side was made."""
        a, b, before, apart = left, right, len(self.halves), True
        while True:
            if self.merged.get((a, b), before) < before:
                apart = False
                break
            if a < self.singles and b < self.singles:
                break
            # At equal ranks, the merge further left came first, so the right one is undone first.
            if a > b:
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def ranks(self, data: bytes) -> list[int]:
        """The tokens of one word's bytes."""
        # Matches by where they end in the reversed word.  Of those that end together, the automaton
        # gives the longest first; reversed, it comes last and stays.
        longest = dict(reversed([*self.automaton.iter(data[::-1].decode("latin-1"))]))
        sizes, shorter, pairs, last = self.sizes, self.shorter, self.pairs, len(data) - 1
        out, at, before, closed, token = [], 0, -1, set(), longest[last]
        while at <= last:
            while token >= 0:
                if at + sizes[token] not in closed:
                    apart = before < 0 or pairs.get((before, token))
                    if self.stand_apart(before, token) if apart is None else apart:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, before = at + sizes[token], token
                token = longest.get(last - at, -1)
            else:  # nothing fits after the last token: it was wrong, and nothing may end here again
                closed.add(at)
                token = out.pop()
                at, before = at - sizes[token], out[-1] if out else -1
                token = shorter[token]
        return out

    def word_ids(self, text: str) -> bytes:
        """The ids of a piece of text, little-endian unsigned 32-bit integers."""
        out = []
        for part in self.added_texts.split(text) if self.added_texts and self.added_texts.search(text) else [text]:
            if part in self.added:
                out.append(struct.pack("<I", self.added[part]))
            elif part:
                if max(part) < SETTLED:
                    words = WORDS.findall(part)
                else:
                    words = [bytes(self.alphabet[c] for c in w).decode() for w, _ in self.splitter.pre_tokenize_str(part)]
                for word in words:
                    ids = self.words.get(word)
                    if ids is None:
                        ids = [self.ids[r] for r in self.ranks(word.encode())]
                        ids = self.remembered(word, struct.pack(f"<{len(ids)}I", *ids))
                    out.append(ids)
        return b"".join(out)

    def remembered(self, text: str, ids: bytes) -> bytes:
        if len(self.words) < REMEMBERED_WORDS and len(text) < 100:
            self.words[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, looked up for each stretch between spaces that was met before."""
        if UNSAFE_SPACE.search(text):
            pieces = SAFE_SPACE.split(text)
        else:  # every space starts a word of its own
            first, *others = text.split(" ")
            pieces = [first, *(" " + w for w in others)]
        known, out = self.words, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = self.remembered(piece, self.word_ids(piece))
            out.append(ids)
        return b"".join(out)


@worker_cache(1)
def byte_pairs(path: str) -> BytePairs:
    """The encoder that the tasks of one Python worker share."""
    return BytePairs(path)


class TokenBytes:
    """All tokens' bytes in one string, and where each id's bytes start in it."""

    def __init__(self, path: str) -> None:
        spec, alphabet = vocabulary(path), byte_alphabet()
        names = {i: name for name, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        parts = [b""] * (max(names) + 1)
        for i, name in names.items():
            parts[i] = bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray) -> bytes:
        starts = self.starts[ids]
        sizes = self.starts[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        return self.data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@worker_cache(1)
def token_bytes(path: str) -> TokenBytes:
    return TokenBytes(path)


def encoded(text: Column | str, tokenizer: str | None = None) -> Column:
    """The ids of a text column as binary: little-endian unsigned 32-bit integers, none for null.

    The texts of added tokens count as these tokens; nothing is added around a text."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(path)
        return pa.array([pairs.encode(t.as_py() or "") for t in texts], "binary")

    return encode(text)


def decoded(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of a column of ids as encoded() gives them; bytes that are not UTF-8 show as U+FFFD."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        table = token_bytes(path)
        return pa.array([table.decode(np.frombuffer(r.as_py() or b"", "<u4")).decode("utf-8", "replace") for r in rows], "string")

    return decode(ids)


def corpus_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document, decode its ids again, and give digests of both.

    One row comes back for each row of the table, repeated ones too; a null text counts as empty."""
    ids = documents(spark, folder, "doc_id", "text").select("doc_id", encoded("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded("ids").cast("binary"), 256).alias("decoded_sha256"))
