"""Alignment of the tokens that two tokenizers make of the same text.

Side A is a byte-level BPE, side B a SentencePiece BPE; both read the text behind one
space.  Both start a token at every space that follows a word, so each different word is
encoded and aligned once, and texts are put together from their words.

The words lie on one axis of bytes, a stretch for each.  An as-of merge in each direction
gives for every token start the token of the other side that covers it; together these
are all overlaps.  Where both sides start a token at once, a new group begins: the
smallest stretches that both sides cut in the same places.

Every token of A in a group is linked to every token of B in it.  Links are kept as
different id pairs with their number per document, so a long stretch without a common
cut, such as a run of one character, stays small.

A text that is null or empty, or that either side can't give back byte for byte (such as
one holding the piece model's space sign), has no tokens.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwise.llm import sentence_pieces
from tierwise.llm.batches import in_text_parts
from tierwise.operators.joins import bounded_broadcast
from tierwise.sources.warehouse import scratch_table

TOKENIZER_FILE = "byte_bpe_50k.json"
ALIGNMENT = (
    "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
    "a_ids:array<int>,b_ids:array<int>,links:array<bigint>>"
)

_TEXT_BYTES = 6_000_000
"""Text whose different words are looked for at once."""

_JOINED_WORDS = 200
_WORDS_ENCODED = 25_000
_WORDS_AT_ONCE = 100_000
_WIDE_GROUP = 10_000
"""Links from which a group's ids are counted before they are paired."""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, characters from 256 on for the other bytes in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Words(NamedTuple):
    """Alignments of different words."""

    counts: np.ndarray
    """Tokens of A, tokens of B, groups and links: a row each, with a column for each word."""
    groups: pa.Array
    n_pairs: np.ndarray
    """Different id pairs of each word; ``pairs`` and ``links`` hold them word by word."""
    pairs: np.ndarray
    links: np.ndarray


class Aligner:
    def __init__(self, tokenizer: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        if self.a.normalizer is not None or not vocabulary.keys() >= alphabet.keys():
            raise ValueError("needs a byte-level tokenizer that keeps texts as they are")
        self.b = sentence_pieces.tokenizer(model)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(alphabet.__getitem__, token))
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        self.b_sizes = np.array([len(x) for x in self.b.surfaces])
        ends = ((len(self.a_bytes), (",", "|")), (len(self.b_sizes), (",", ";", "")))
        self.labels = pa.array([f"{i}{end}" for size, marks in ends for end in marks for i in range(size)])

    def align(self, texts: list[str | None]) -> Iterator[pa.StructArray]:
        """One alignment for each text, in arrays of some texts each; see :data:`ALIGNMENT`."""
        spaced = [" " + text if text and self.b.given_back(text) == " " + text else "" for text in texts]
        codes, ends, different = different_words(spaced, self.b.words_merge_alone)
        words = self._align_words(different)
        start = 0
        while start < len(texts):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + _WORDS_AT_ONCE, side="right")))
            yield self._put_together(words, codes[before : ends[stop - 1]], ends[start:stop] - before)
            start = stop

    def _encode_a(self, words: list[str], word_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; ``word_ends`` are the words' ends in bytes.

        Each word starts with a space, which the tokenizer joins to white space before it but
        to no other character.  So words are encoded in one string, up to one that ends in
        white space, and cut apart by their bytes."""
        last = {i for i, word in enumerate(words, 1) if word[-1].isspace()}
        cuts = sorted(last.union(range(_JOINED_WORDS, len(words), _JOINED_WORDS), [len(words)]))
        joined = ["".join(words[i:j]) for i, j in zip([0, *cuts[:-1]], cuts, strict=True)]
        found = self.a.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
        return ids, np.diff(np.searchsorted(np.cumsum(self.a_sizes[ids]), word_ends) + 1, prepend=0)

    def _align_words(self, different: pa.Array) -> Words:
        """Align each word on its own: both sides start a token at its first space."""
        found = []
        for start in range(0, len(different), _WORDS_ENCODED):
            part = different.slice(start, _WORDS_ENCODED)
            words = part.to_pylist()
            a, n_a = self._encode_a(words, np.cumsum(pc.binary_length(part).to_numpy()))
            b, n_b = self.b.encode_words([word.replace(" ", sentence_pieces.SPACE) for word in words])
            order = np.arange(len(words))
            a_word, b_word = np.repeat(order, n_a), np.repeat(order, n_b)
            over_a, over_b = overlaps(self.a_sizes[a], a_word, self.b_sizes[b], b_word)
            a_group, b_group = np.cumsum(over_a["same_start"]) - 1, np.cumsum(over_b["same_start"]) - 1
            in_a, in_b = np.bincount(a_group), np.bincount(b_group)
            group_word = a_word[over_a["same_start"].to_numpy()]
            word, a_ids, b_ids, links = self._pairs(a, a_group, in_a, b, b_group, in_b, group_word)
            counts = [n_a, n_b, np.bincount(group_word, minlength=len(words)), np.bincount(word, links, len(words)).astype(np.int64)]
            found.append((np.stack(counts), self._groups(a, a_group, in_a, b, b_group, in_b, n_a + n_b),
                          np.bincount(word, minlength=len(words)), a_ids * len(self.b_sizes) + b_ids, links))
        if not found:
            return Words(np.zeros((4, 0), np.int64), pa.array([], pa.string()), *np.zeros((3, 0), np.int64))
        counts, groups, *pairs = zip(*found, strict=True)
        return Words(np.concatenate(counts, axis=1), pa.concat_arrays(groups), *map(np.concatenate, pairs))

    def _groups(self, a, a_group, in_a, b, b_group, in_b, sizes) -> pa.Array:
        """Each word's groups: ids of A, ``|``, ids of B, joined by ``;``."""
        labels = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        labels[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + a_last * len(self.a_bytes)
        b_label = 2 * len(self.a_bytes) + b + b_last * len(self.b_sizes)
        labels[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b_label
        ends = np.cumsum(sizes)
        labels[ends - 1] += len(self.b_sizes)
        return joined(self.labels.take(pa.array(labels)), ends)

    def _put_together(self, words: Words, codes: np.ndarray, ends: np.ndarray) -> pa.StructArray:
        """The alignments of texts that are given as words, each text up to one of ``ends``."""
        sums = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(words.counts[:, codes], axis=1)], axis=1)
        counts = np.diff(sums[:, ends], prepend=0)
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), words.groups.take(pa.array(codes))), ";")
        doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        n_pairs = words.n_pairs[codes]
        at = np.repeat((np.cumsum(words.n_pairs) - words.n_pairs)[codes] - np.cumsum(n_pairs) + n_pairs, n_pairs) + np.arange(n_pairs.sum())
        width = len(self.a_bytes) * len(self.b_sizes)
        keys, links = summed(np.repeat(doc * width, n_pairs) + words.pairs[at], words.links[at])
        doc, pair = np.divmod(keys, width)
        pair_ends = pa.array(np.searchsorted(doc, np.arange(len(ends) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(pair_ends, pa.array(x, t))
                 for x, t in zip((*np.divmod(pair, len(self.b_sizes)), links), (pa.int32(), pa.int32(), pa.int64()), strict=True)]
        names = ["n_a", "n_b", "n_groups", "n_links", "groups", "a_ids", "b_ids", "links"]
        return pa.StructArray.from_arrays([*map(pa.array, counts), groups, *lists], names)

    def _pairs(self, a, a_group, in_a, b, b_group, in_b, group_doc) -> tuple[np.ndarray, ...]:
        """Document, id of A, id of B and number of links of each different pair, by document."""
        width = len(self.b_sizes)
        base = group_doc * (len(self.a_bytes) * width)
        wide = in_a * in_b > _WIDE_GROUP
        times = np.where(wide, 0, in_b)[a_group]
        first_b = np.cumsum(in_b) - in_b
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        partner = b[np.repeat(first_b[a_group], times) + within]
        keys, links = np.unique(np.repeat(base[a_group] + a.astype(np.int64) * width, times) + partner, return_counts=True)
        if wide.any():
            found = [(keys, links)]
            first_a = np.cumsum(in_a) - in_a
            for g in np.flatnonzero(wide):
                (x, x_times), (y, y_times) = (
                    np.unique(ids[first[g] : first[g] + size[g]], return_counts=True)
                    for ids, first, size in ((a, first_a, in_a), (b, first_b, in_b))
                )
                found.append(((base[g] + x.astype(np.int64)[:, None] * width + y).ravel(), np.outer(x_times, y_times).ravel()))
            keys, links = summed(*map(np.concatenate, zip(*found, strict=True)))
        doc, pair = np.divmod(keys, len(self.a_bytes) * width)
        return doc, *np.divmod(pair, width), links


def different_words(texts: list[str], cut: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts as numbers of their words, the end of each text among these, and the different words.

    A word is a run of spaces with what follows it.  White space of other kinds stays in the
    word before it, together with the spaces after it.  Without ``cut`` each text is one word."""
    raw = [text.encode() for text in texts]
    data = b"".join(raw)
    text_ends = np.cumsum([len(x) for x in raw], dtype=np.int64)
    starts = np.zeros(len(data) + 1, bool)
    if cut:
        chars = np.frombuffer(data, np.uint8)
        at = np.flatnonzero((chars[1:] == 32) & (chars[:-1] > 32)) + 1
        # The last bytes of wide white space, and of some other characters, which do no harm.
        wide = np.isin(chars[at - 2], (0x80, 0x81, 0x9A)) & np.isin(chars[at - 3], (0xE1, 0xE2, 0xE3)) | (chars[at - 2] == 0xC2)
        starts[at[~wide]] = True
    starts[[0, *text_ends]] = True
    ends = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), np.searchsorted(ends, text_ends), coded.dictionary


def joined(texts: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring texts as one, up to each of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), texts), "")


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def overlaps(a_sizes: np.ndarray, a_doc: np.ndarray, b_sizes: np.ndarray, b_doc: np.ndarray) -> tuple[pd.DataFrame, ...]:
    """For each token of A the token of B that covers its start, and the other way round.

    Columns ``mine`` and ``other`` are positions in the two token arrays; the union of both
    frames is every overlap.  ``same_start`` tells whether the two tokens start together.
    Each document's bytes have their own stretch of the axis, so no match leaves a document."""
    sides = []
    for sizes, doc in ((a_sizes, a_doc), (b_sizes, b_doc)):
        start = np.cumsum(sizes) - sizes + doc
        sides.append(pd.DataFrame({"start": start, "mine": np.arange(len(start)), "own_start": start}))
    out = []
    for this, that in (sides, sides[::-1]):
        covering = that.rename(columns={"mine": "other", "own_start": "other_start"})
        found = pd.merge_asof(this, covering, on="start")
        out.append(found.assign(same_start=found["own_start"] == found["other_start"]))
    return tuple(out)


@functools.lru_cache(maxsize=2)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """One per worker process.  The worker's cores belong to Spark, so the tokenizer starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(tokenizer, model)


def align(spark: SparkSession, text: Column, tokenizer: str, model: bytes) -> Column:
    """The alignment of the two tokenizers' tokens of ``text``, as :data:`ALIGNMENT`.

    Both vocabularies have a fixed size and are broadcast once."""
    shared = spark.sparkContext.broadcast((tokenizer, model))

    @F.arrow_udf(ALIGNMENT)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*shared.value)
        for batch in in_text_parts(batches, rows=10_000, size=_TEXT_BYTES):
            yield from aligner.align(batch.to_pylist())

    return aligned(text)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each id pair is linked, and whether no partner of its A id is in more."""
    pairs = aligned.select(F.inline(F.arrays_zip("a_ids", "b_ids"))).toDF("a_id", "b_id")
    counts = pairs.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("n_rows"))
    highest = F.max("n_rows").over(Window.partitionBy("a_id"))
    return counts.select("a_id", "b_id", "n_rows", (F.col("n_rows") == highest).alias("is_best"))


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document and weigh its links by how common they are.

    The alignments are written once, since the counts over all documents must be known
    before any document's sums.  The counts are broadcast if they are small enough; otherwise
    the links are shuffled to them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = align(spark, F.col("text"), tokenizer_file(tokenizer_dir), sentence_pieces.model_file(tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
    aligned = scratch_table(rows, "token-alignments")
    counts = bounded_broadcast(scratch_table(pair_counts(aligned), "token-pair-counts"))
    links = aligned.select("row", F.inline(F.arrays_zip("a_ids", "b_ids", "links"))).toDF("row", "a_id", "b_id", "links")
    sums = links.join(counts, ["a_id", "b_id"]).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_rows")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
