"""Byte-pair encoding of whole documents with a word-end vocabulary, and decoding back.

A word's symbols form a doubly linked list; a priority queue holds the ranks of the merges that
adjacent symbols allow. The best merge is taken until none is left, and queue entries whose
symbols have changed meanwhile are skipped. Text decodes by joining the vocabulary's strings.
The vocabulary file is read once on the Spark driver and travels with the job, so executors need
no copy of it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.tables import read_table

# Unicode's white space. str.split() also splits on the four separators U+001C to U+001F.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"

CACHE_BYTES = 64 << 20  # what results kept for reuse may take, about
LONGEST_KEPT = 64  # characters; longer parts of a text hardly ever come back
BATCH_TOKENS = 1 << 19


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Results(dict):
    """Results of a function by its text, within a limit of memory.

    When half the limit is full, the results become the older half; those in use come back from it.
    """

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.size, self.older = function, 0, {}

    def __missing__(self, text: str):
        result = self.older.get(text) or self.function(text)
        if len(text) <= LONGEST_KEPT:
            # An entry, its key and its result take some 300 bytes and up to 20 more per character.
            self.size += 300 + 20 * len(text)
            if self.size > CACHE_BYTES // 2:
                older = dict(self)
                self.forget()
                self.older = older
            self[text] = result
        return result

    def forget(self) -> None:
        self.clear()
        self.size, self.older = 0, {}


class WordBpe:
    """Encoder and decoder for one vocabulary file in the tokenizers JSON format."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.pieces = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.inner = [self.ids[c] for c in byte_characters()]
        self.last = [self.ids[c + model["end_of_word_suffix"]] for c in byte_characters()]
        self.known_chunks, self.known_pieces = Results(self.encode_chunk), Results(self.encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in rank order, the leftmost first among equal ranks.

        A queue entry is one number: the merge's rank above, the left symbol's place below.
        """
        n, rank_of, merged_id = len(symbols), self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # stale: a neighbour was merged since
            symbols[i], symbols[j] = merged, _ = merged_id[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one word, number or run of signs."""
        *inner, last = piece.encode()
        return tuple(self.merge([*map(self.inner.__getitem__, inner), self.last[last]]))

    def encode_chunk(self, chunk: str) -> tuple[tuple[int, ...], str]:
        """Ids of a run of normalised text without white space, and its decoded form."""
        if chunk.isalpha() and chunk.isascii():
            out = self.known_pieces[chunk]
        else:
            out = tuple(i for piece in self.pieces.findall(chunk) for i in self.known_pieces[piece])
        return out, self.decode(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings joined by spaces; word ends stay marked."""
        return " ".join(map(self.strings.__getitem__, ids))

    def chunks(self, text: str) -> Iterator[tuple[tuple[int, ...], str]]:
        """Ids and decoded form of each part of a text between white space or special tokens."""
        for part in self.split_special.split(text):
            if part in self.special:
                yield (self.special[part],), part
                continue
            # Letters are lower-cased one by one, so a capital sigma never takes its final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = filter(None, SPACES.split(part)) if any(c in part for c in SEPARATORS) else part.split()
            yield from map(self.known_chunks.__getitem__, chunks)

    def encode(self, text: str) -> list[int]:
        return [i for ids, _ in self.chunks(text) for i in ids]


@lru_cache(maxsize=1)
def codec(spec: str) -> WordBpe:
    return WordBpe(spec)


def _encode_batches(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    bpe = codec(spec)

    def batch(keys: list, offsets: list[int], ids: array, decoded: list[str], kind: pa.DataType) -> pa.RecordBatch:
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(memoryview(ids), pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), tokens, pa.array(decoded, pa.string())],
                                          names=["doc_id", "ids", "decoded"])

    for rows in batches:
        keys, offsets, ids, decoded = [], [0], array("i"), []
        for key, text in zip(rows.column(0), rows.column(1)):
            parts = []
            for chunk_ids, chunk_text in bpe.chunks(text.as_py() or ""):
                ids.extend(chunk_ids)
                parts.append(chunk_text)
            keys.append(key.as_py())
            offsets.append(len(ids))
            decoded.append(" ".join(parts))
            if len(ids) >= BATCH_TOKENS:
                yield batch(keys, offsets, ids, decoded, rows.column(0).type)
                keys, offsets, ids, decoded = [], [0], array("i"), []
        if keys:
            yield batch(keys, offsets, ids, decoded, rows.column(0).type)
    # The worker may go on to other stages, which need the memory.
    bpe.known_chunks.forget()
    bpe.known_pieces.forget()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them, for every row of ``docs``.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names. Null and empty texts give no ids and an empty decoded text. Repeated
    rows and null ids come back as they are; an empty table gives no rows. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, spec=spec), f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of its decoded text."""
    return encode_documents(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
