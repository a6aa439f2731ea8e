"""Byte-level BPE encoding and decoding.

Texts are split by the tokenizer's pattern; each piece is then merged on its
own.  The pieces of words that a worker has not met lately are encoded together:
they are bucketed by length into padded matrices of token ids, and every row merges its
leftmost minimum-rank pair in each round.  Pair ranks come from a hashed table,
merged rows are compacted one column to the left, and finished rows leave the
matrix.  Encoded words are kept in a bounded cache, since they repeat.

Null text encodes as the empty text: no ids.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
"""White space with what follows it.  The split pattern never joins a character
to white space after it, so a word splits alone as it does in its text."""
RANK_FILE = "byte_bpe_50k.tiktoken"

_NONE = np.int32(2**31 - 1)
_FREE = np.uint64(2**64 - 1)
_CACHED_WORDS = 100_000
_CHUNK_CHARS = 500_000
_WIDEST_ROW = 128
"""Longest piece, in bytes, that goes into a matrix.  Rows of a matrix take one
round per merge over their whole width, so longer pieces use a heap instead."""


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        bits = max(8, int(4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.last = (1 << bits) - 1
        self.keys = np.full(1 << bits, _FREE)
        self.merged = np.full(1 << bits, _NONE, np.int32)
        keys, merged = np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.merged[slots] == _NONE)
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.merged[slots[put]] = keys[put], merged[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, merged, slots = keys[left], merged[left], (slots[left] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id for each pair; the largest int32 where there is none."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)).ravel()
        slots = self._slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.merged[slots], _NONE)
        going = np.flatnonzero((there != keys) & (there != _FREE))
        slots = slots[going]
        while len(going):  # a pair lies before the next free slot
            slots = (slots + 1) & self.last
            there = self.keys[slots]
            same = there == keys[going]
            found[going[same]] = self.merged[slots[same]]
            left_over = ~same & (there != _FREE)
            going, slots = going[left_over], slots[left_over]
        return found.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one vocabulary of ``bytes -> rank``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = re.compile(WORD).findall
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cache: dict[str, bytes] = {}

    @functools.cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.ranks)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, chunk, chars = [], [], 0
        for text in texts:
            chunk.append(self.words(text) if text else [])
            chars += len(text or "")
            if chars > _CHUNK_CHARS:
                out += self._encode_words(chunk)
                chunk, chars = [], 0
        return out + self._encode_words(chunk)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        new = {word: self.split(word) for word in set().union(*texts).difference(self.cache)}
        pieces = list(set().union(*new.values()))
        ids = dict(zip(pieces, self._encode_pieces([p.encode("utf-8", "replace") for p in pieces]), strict=True))
        for word, split in new.items():
            self.cache[word] = ids[split[0]] if len(split) == 1 else b"".join(map(ids.__getitem__, split))
        return [b"".join(map(self.cache.__getitem__, words)) for words in texts]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > _WIDEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, members in buckets.items():
            for start in range(0, len(members), 20_000):
                part = members[start : start + 20_000]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[raw]
        column = np.arange(width - 1)
        merged = self.pairs.look_up(ids[:, :-1], ids[:, 1:])
        merged[column >= sizes[:, None] - 1] = _NONE
        rows = np.arange(len(pieces))
        out: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = merged.argmin(axis=1)
            every = np.arange(len(rows))
            best = merged[every, at]
            done = best == _NONE
            if done.any():
                for row, size, found in zip(rows[done], sizes[done], ids[done].astype("<u4"), strict=True):
                    out[row] = found[:size].tobytes()
                going = ~done
                rows, sizes, ids, merged, at, best = (x[going] for x in (rows, sizes, ids, merged, at, best))
                if not len(rows):
                    break
                every = np.arange(len(rows))
            ids[every, at] = best
            ids[:, 1:-1] = np.where(column[1:] > at[:, None], ids[:, 2:], ids[:, 1:-1])
            merged[:, :-1] = np.where(column[:-1] > at[:, None], merged[:, 1:], merged[:, :-1])
            sizes -= 1
            merged[every, np.maximum(sizes - 1, 0)] = _NONE
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left + 1 < sizes))
                merged[some, left[some]] = self.pairs.look_up(ids[some, left[some]], ids[some, left[some] + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, by a heap of (rank, position)."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        tokens, ranks, heap = self.tokens, self.ranks, []

        def push(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                rank = ranks.get(tokens[ids[i]] + tokens[ids[after[i]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids)):
            push(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            push(before[i])
            push(i)
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


def read_ranks(blob: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, blob.splitlines())}


@functools.lru_cache(maxsize=2)
def _tokenizer(blob: bytes) -> ByteBpe:
    """One per worker process and vocabulary, shared by the tasks it runs."""
    return ByteBpe(read_ranks(blob))


def rank_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids of ``text`` as binary: little-endian unsigned 32-bit integers.

    The vocabulary has a fixed size and is broadcast once."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for batch in in_parts(batches):
            yield pa.array(tokenizer.encode(batch.to_pylist()), pa.binary())
        tokenizer.cache.clear()  # the worker may go on to other work

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that the token ids of :func:`encode` stand for."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for batch in in_parts(batches):
            yield pa.array([tokenizer.decode(x) for x in batch.to_pylist()], pa.binary())

    return text(ids)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show that both came out right."""
    ranks = rank_file(tokenizer_dir)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = docs.select("doc_id", encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", decode(spark, F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
