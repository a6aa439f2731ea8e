"""SentencePiece BPE encoding and decoding.

The words of many texts are merged together in one flat array of symbols.  In each
round every word finds the best rank among its neighbouring pairs and merges that
pair wherever it occurs, leftmost first; merged symbols are compacted and finished
words leave the array, until no pair remains.  A merge that opens a pair of the same
or a better rank ends the round for its word, since that pair comes before the
occurrences further right.  So the pieces are those of one merge at a time.

The model must be a BPE model with byte fallback, without user-defined symbols.
Characters that are no piece become the pieces of their UTF-8 bytes.  Null and empty
texts have no ids.  Begin and end ids are never added.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts, in_text_parts
from tierwise.llm.byte_bpe import PairTable

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_NONE = np.int32(2**31 - 1)
_CACHED_WORDS = 200_000
_LONGEST_CACHED = 100
_CHUNK_CHARS = 1_000_000


class PieceBpe:
    """Encoder and decoder for one model.

    Symbols are numbered by merge priority: pieces by falling score, then the characters
    that only occur inside pieces, then every other character by its code point."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = [i for i in ids if sp.is_unknown(i) or sp.is_control(i) or sp.is_unused(i)]
        byte_ids = [i for i in ids if sp.is_byte(i)]
        if len(byte_ids) != 256 or any(sp.is_unused(i) for i in special):
            raise ValueError("needs a model with byte fallback and no unused pieces")
        normal = sorted(set(ids).difference(special, byte_ids), key=lambda i: (-sp.get_score(i), i))
        scores = np.array([-sp.get_score(i) for i in normal])
        self.ranks = np.append(np.searchsorted(scores, scores), _NONE).astype(np.int32)
        pieces = [sp.id_to_piece(i) for i in normal]
        inner = sorted(set("".join(pieces)).difference(pieces))
        numbers = {piece: n for n, piece in enumerate(pieces + inner)}
        self.pairs = PairTable(numbers)
        self.ids = np.array(normal, np.int32)
        self.known = len(numbers)
        self.chars = np.arange(0x110000, dtype=np.int32) + np.int32(self.known)
        for piece, n in numbers.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = n
        self.inner = np.array([ord(c) for c in inner], np.int64)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.words_merge_alone = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = self._splitter(pieces) if self.words_merge_alone else lambda text: [text]
        self.normalize = sp.normalize
        self.cache: dict[str, bytes] = {}

        self.control = {i for i in special if sp.is_control(i)}
        self.opening = {i for i, p in zip(normal, pieces, strict=True) if p.startswith(SPACE)}
        self.surfaces = [b""] * len(ids)
        for i, piece in zip(normal, pieces, strict=True):
            self.surfaces[i] = piece.replace(SPACE, " ").encode()
        for i in special:
            self.surfaces[i] = b"" if i in self.control else " ⁇ ".encode()
        for byte, i in enumerate(byte_ids):
            self.surfaces[i] = bytes([byte])

    @staticmethod
    def _splitter(pieces: list[str]):
        """Splits a text into words that merge alone: no piece has a space after another character.

        Pieces of spaces only tie and merge from the left, so those of the greatest length are
        cut off a long run as well; no piece goes on from them."""
        longest = max((len(p) for p in pieces if not p.strip(SPACE)), default=1)
        joined = max((len(p) - len(p.lstrip(SPACE)) for p in pieces if p.strip(SPACE)), default=0)
        run = f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + joined}}})"
        return re.compile(f"{run}|{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of each text as little-endian 32-bit integers."""
        out, chunk, chars = [], [], 0
        for text in texts:
            chunk.append(self.words(self.normalize(text)) if text else [])
            chars += len(text or "")
            if chars > _CHUNK_CHARS:
                out += self._encode_chunk(chunk)
                chunk, chars = [], 0
        return out + self._encode_chunk(chunk)

    def given_back(self, text: str | None) -> str:
        """What the pieces of a text spell, with the space before it; pieces lose nothing of the normalized text."""
        return self.normalize(text).replace(SPACE, " ") if text else ""

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces stand for, without the space that encoding put before it."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace_each_byte")
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first in self.opening else text

    def _encode_chunk(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        new = list(set().union(*texts).difference(self.cache))
        found = dict(zip(new, self._cut(*self._merge(new)), strict=True)) if new else {}
        self.cache.update(found)
        out = [b"".join(map(self.cache.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > _LONGEST_CACHED:
                del self.cache[word]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of normalized words, one word after the other, and the number of ids of each."""
        split = list(map(self.words, words))
        ids, ends = self._merge([part for parts in split for part in parts])
        return ids, np.diff(ends[np.cumsum(list(map(len, split))) - 1], prepend=0)

    @staticmethod
    def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        flat, ends = ids.tobytes(), (ends * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The symbol that the pair at each position merges to; none across the end of a word."""
        out = np.full(len(at), _NONE)
        inside = np.flatnonzero(at + 1 < len(symbols))
        inside = inside[word[at[inside]] == word[at[inside] + 1]]
        out[inside] = self.pairs.look_up(symbols[at[inside]], symbols[at[inside] + 1])
        return out

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each word end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        merged = self._look_up(symbols, word, np.arange(len(symbols)))
        done_words, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            rank = self._rank(merged)
            best = np.minimum.reduceat(rank, first)
            if (best == _NONE).any():
                going = np.repeat(best != _NONE, length)
                done_words.append(word[~going])
                done_symbols.append(symbols[~going])
                symbols, word, merged, rank = symbols[going], word[going], merged[going], rank[going]
                length, best = length[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            at = self._in_order(symbols, word, merged, at)
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, merged = symbols[keep], word[keep], merged[keep]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            merged[changed] = self._look_up(symbols, word, changed)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return self._to_ids(symbols[order], word[order], len(words))

    def _rank(self, merged: np.ndarray) -> np.ndarray:
        return self.ranks[np.minimum(merged, len(self.ranks) - 1)]

    def _in_order(self, symbols: np.ndarray, word: np.ndarray, merged: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Those of the equal pairs at ``at`` that merge before any other pair of their word."""
        if len(at) == 1:
            return at
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - run) % 2 == 0]
        again = np.flatnonzero(word[at[1:]] == word[at[:-1]])
        if not len(again):
            return at
        merged = merged[at]
        left = np.where(np.diff(at, prepend=-3) == 2, np.roll(merged, 1), symbols[at - 1])
        opened = np.full(len(at), _NONE)
        has_left = np.flatnonzero((at > 0) & (word[at - 1] == word[at]))
        opened[has_left] = self.pairs.look_up(left[has_left], merged[has_left])
        after = np.minimum(at + 2, len(symbols) - 1)
        has_right = np.flatnonzero((at + 2 < len(symbols)) & (word[after] == word[at]))
        right = self.pairs.look_up(merged[has_right], symbols[after[has_right]])
        opened[has_right] = np.minimum(opened[has_right], right)
        stops = np.cumsum(self._rank(opened) <= self._rank(merged))
        before = np.concatenate([[0], stops[:-1]])
        first = np.flatnonzero(np.diff(word[at], prepend=-1))
        return at[before == np.repeat(before[first], np.diff(first, append=len(at)))]

    def _to_ids(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Model ids of each word's symbols, with the bytes of characters that are no piece."""
        pieces = len(self.ids)
        ids = self.ids[np.minimum(symbols, pieces - 1)]
        odd = np.flatnonzero(symbols >= pieces)
        if len(odd):
            codes = symbols[odd].astype(np.int64) - self.known
            inner = codes < 0
            codes[inner] = self.inner[symbols[odd][inner] - pieces]
            width = np.ones(len(symbols), np.int64)
            width[odd] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            start = np.cumsum(width) - width
            ids, word = np.repeat(ids, width), np.repeat(word, width)
            text = "".join(map(chr, codes.tolist())).encode("utf-8", "surrogatepass")
            within = np.arange(len(text)) - np.repeat(np.cumsum(width[odd]) - width[odd], width[odd])
            ids[np.repeat(start[odd], width[odd]) + within] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return ids.astype("<i4"), np.searchsorted(word, np.arange(n), side="right")


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


@functools.lru_cache(maxsize=2)
def tokenizer(model: bytes) -> PieceBpe:
    """One per worker process and model, shared by the tasks it runs."""
    import codecs

    codecs.register_error("replace_each_byte", _replace_each_byte)
    return PieceBpe(model)


def model_file(folder: str | None = None) -> bytes:
    """The model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Piece ids of ``text`` as an array of integers; the model has a fixed size and is broadcast once."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = tokenizer(shared.value)
        for batch in in_text_parts(batches):
            found = pieces.encode(batch.to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        pieces.cache.clear()  # the worker may go on to other work

    return ids(text)


def decode(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text of the piece ids in an array of integers; null for null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = tokenizer(shared.value)
        for batch in in_parts(batches):
            yield pa.array([None if x is None else pieces.decode(x) for x in batch.to_pylist()], pa.string())

    return text(ids)


def piece_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show that both came out right.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text.  One row per row of the table, repeated rows included."""
    model = model_file(tokenizer_dir)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = docs.select("doc_id", encode(spark, F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", "ids", decode(spark, F.col("ids"), model).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
