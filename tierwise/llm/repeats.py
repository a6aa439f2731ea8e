"""Repeated byte strings across documents, by sorting fingerprints of growing length.

To find every string of ``length`` bytes that also starts earlier, positions get
the fingerprint of a short piece, and Spark sorts them by fingerprints of growing
pieces up to ``length``; what becomes unique on the way is dropped.

Sorting all positions each time would shuffle many times the text.  Two steps keep
the volume near the text's own:

* Each string is represented by its smallest-ranked quarter-length piece.  Equal
  strings choose equal pieces, so strings whose piece is unique are unique.
* Neighbouring strings with the same piece form a run.  One sort by (rank of the
  piece, rank of the run's whole text, document, start) settles most of them: a
  run whose text was met before is repeated as a whole.  Runs that share the
  piece but not the text are cut into runs of eight strings, whose common bytes
  are the next piece, and sorted again.  What is open then goes on to pairs of
  half-length ranks per position.

Runs travel as one number each.  A piece that very many texts share is dealt out
to several tasks; its runs only stay open for longer.

Strings are judged on the input; overlapping ones count; none crosses documents.
Null text is the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm.batches import in_parts
from tierwise.llm.fingerprints import Fingerprints, mix
from tierwise.session import shared_dir

LENGTH = 100
_NARROW = 8
_COMMON = 2_000
"""Most pieces dealt out to several tasks."""
_CHUNK_BYTES = 500_000


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def runs_of(data: np.ndarray, sizes: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings that share their smallest piece, over documents laid end to end.

    Returns the document's index, the first start in it, how many strings follow
    the first, how far ahead of it the piece is, and the ranks of the piece and of
    the run's text."""
    piece = length // 4
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("doc", "start", "more", "ahead", "piece", "text")}
    prints = Fingerprints(data)
    place_bits = np.uint64(int(len(data)).bit_length())
    ranks = prints.all_of(piece)
    keyed = (ranks >> place_bits << place_bits) | np.arange(len(ranks), dtype=np.uint64)
    chosen = (_window_minimum(keyed, length - piece + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= ends[doc]
    new = np.flatnonzero(inside & np.r_[True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])])
    stop = np.r_[new[1:], len(chosen)] if len(new) else new
    stop = np.minimum(stop, ends[doc[new]] - length + 1)
    at = chosen[new]
    text = _rank_run(prints, new, stop - 1 - new, at - new, length)
    return {"doc": doc[new], "start": new - (ends - sizes)[doc[new]], "more": stop - 1 - new, "ahead": at - new, "piece": ranks[at].view(np.int64), "text": text}


def _rank_run(prints: Fingerprints, start: np.ndarray, more: np.ndarray, ahead: np.ndarray, length: int) -> np.ndarray:
    """A rank of each run's text and of where the piece lies in it."""
    return (prints.ranges(start, start + more + length) ^ mix(ahead.astype(np.uint64) << np.uint64(32) | more.astype(np.uint64))).view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids, parts, size = [], [], 0
    rows = zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)
    for i, text in rows:
        ids.append(i)
        parts.append(text or b"")
        size += len(parts[-1])
        if size > _CHUNK_BYTES:
            yield np.array(ids), np.array([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)
            ids, parts, size = [], [], 0
    if ids:
        yield np.array(ids), np.array([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)


def _pack(start: np.ndarray, more: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """A run as one number that sorts by ``start``."""
    return start << 24 | more << 12 | ahead


def _unpack(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 24, runs >> 12 & 0xFFF, runs & 0xFFF


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for ids, sizes, data in _chunks(batch):
                found = runs_of(data, sizes, length)
                runs = _pack(found["start"], found["more"], found["ahead"])
                yield pa.RecordBatch.from_pydict({"piece": found["piece"], "text": found["text"], "id": ids[found["doc"]], "run": runs})

    return run


_RUN = "piece long, text long, id long, run long"


def _settle(common: list[int]):
    """Settle runs in sorted order: drop those with a unique piece and the first of a piece that always has
    the same text, and mark those whose text was met before as ``repeated``.

    A piece at either end of a batch, or in ``common``, may have more runs elsewhere; the first runs of its texts stay open."""
    shared = np.array(common, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            piece, text = batch.column("piece").to_numpy(), batch.column("text").to_numpy()
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            last = np.r_[first[1:], len(piece)] - 1
            several = (text[first] != text[last]) | np.isin(piece[first], shared)
            several[[0, -1]] = True
            repeated = np.r_[False, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])]
            keep = repeated | np.repeat(several, last - first + 1)
            yield batch.select(["id", "run"]).append_column("repeated", pa.array(repeated)).filter(pa.array(keep))

    return run


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The numbers of each list; null is an empty one."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False)
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _narrow(length: int):
    """Cut the open runs of a document into runs of up to ``_NARROW`` strings, with their common bytes as the piece.

    Cuts are made by the distance to the old piece, so equal strings are cut alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, runs in zip(batch.column("id").to_pylist(), batch.column("text"), _lists(batch.column("open")), strict=True):
                prints = Fingerprints(np.frombuffer(text.as_buffer(), np.uint8))
                start, more, ahead = _unpack(runs)
                count = ahead // _NARROW - (ahead - more) // _NARROW + 1
                owner = np.repeat(np.arange(len(runs)), count)
                step = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                last = (start + ahead)[owner] - (ahead[owner] // _NARROW - step) * _NARROW
                first = np.maximum(start[owner], last - _NARROW + 1)
                more = np.minimum((start + more)[owner], last) - first
                yield pa.RecordBatch.from_pydict({
                    "piece": prints.ranges(last, last - _NARROW + 1 + length).view(np.int64), "text": _rank_run(prints, first, more, last - first, length),
                    "id": np.full(len(owner), i), "run": _pack(first, more, last - first),
                })

    return run


def _starts(runs: np.ndarray) -> np.ndarray:
    """Where each string of the runs starts."""
    start, more, _ = _unpack(runs)
    count = more + 1
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _halves(length: int):
    """Both half-length ranks of every position in the open runs of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, runs in zip(batch.column("id").to_pylist(), batch.column("text"), _lists(batch.column("open")), strict=True):
                prints, starts, half = Fingerprints(np.frombuffer(text.as_buffer(), np.uint8)), _starts(runs), length // 2
                ranks = [prints.ranges(x, x + half).view(np.int64) for x in (starts, starts + length - half)]
                yield pa.RecordBatch.from_pydict({"rank": ranks[0], "next": ranks[1], "id": np.full(len(starts), i), "start": starts})

    return run


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", whole_characters: bool = False, carry: Sequence[str] = (),
) -> DataFrame:
    """For every document ``id``: ``n_bytes``, ``spans`` (start and end of every maximal run of bytes that
    are in a string of ``length`` bytes which also starts earlier: in a smaller id, or before in the same text) and
    the bytes ``kept`` outside them; with ``whole_characters``, without the rest of UTF-8 characters that a span splits.
    The columns named in ``carry`` travel with the texts and come back in the struct ``carried``."""
    shared_dir(docs.sparkSession)
    carried = [F.struct(*[docs[f"`{c}`"] for c in carry]).alias("carried")] if carry else []
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"), *carried)
    # Said here, the filter is the same in inner and outer joins below, which then share one shuffle of the texts.
    texts = texts.where("id is not null")
    find, parts = _find_runs(length), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pieces found 50 times or more in a hundredth of all documents; where a run goes has no effect on the result.
    bare = texts.select("id", "text")
    some = bare.where(F.pmod(F.xxhash64("id"), F.lit(100)) == 0).mapInArrow(find, _RUN).groupBy("piece").count()
    common = [r["piece"] for r in some.where("count >= 50").orderBy(F.desc("count")).limit(_COMMON).collect()]

    def settle(runs: DataFrame, common: list[int]) -> DataFrame:
        part = F.when(F.col("piece").isin(common), F.pmod(F.xxhash64("id", "run"), F.lit(max(2, parts // 4)))) if common else F.lit(None)
        ranked = runs.repartition(parts, "piece", part).sortWithinPartitions("piece", "text", "id", "run")
        return ranked.mapInArrow(_settle(common), "id long, run long, repeated boolean")

    wide = settle(bare.mapInArrow(find, _RUN), common).checkpoint()
    open_ = wide.where(~F.col("repeated")).groupBy("id").agg(F.collect_list("run").alias("open"))
    narrow = settle(texts.join(open_, "id").mapInArrow(_narrow(length), _RUN), [])
    marks = wide.where("repeated").union(narrow).groupBy("id").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("run"))).alias("whole"), F.collect_list(F.when(~F.col("repeated"), F.col("run"))).alias("open"))
    marked = texts.join(marks, "id", "left")
    positions = marked.where(F.size("open") > 0).mapInArrow(_halves(length), "rank long, next long, id long, start long")
    first = positions.groupBy("rank", "next").agg(F.min(F.struct("id", "start")).alias("first"))
    first = first.select("first.id", "first.start").groupBy("id").agg(F.collect_list("start").alias("first"))
    schema = T.StructType.fromDDL("id long, n_bytes long, kept binary, spans array<struct<start:int,end:int>>")
    for field in texts.schema.fields[2:]:
        schema.add(field)
    return marked.join(first, "id", "left").mapInArrow(_spans(length, whole_characters), schema)


def _widen(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span with the whole of the UTF-8 characters that its ends split."""

    def inside(at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    first = next((at for at in range(start, max(-1, start - 4), -1) if not inside(at)), start)
    last = next((at for at in range(end, end + 4) if not inside(at)), end)
    return first, last


def _spans(length: int, whole_characters: bool):
    """From a document's repeated runs, its open runs and the first starts among these: what to remove, and the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, found = [], [], []
            marks = [_lists(batch.column(c)) for c in ("whole", "open", "first")]
            for text, whole, open_, first in zip(batch.column("text").to_pylist(), *marks, strict=True):
                repeats = np.zeros(len(text) + 1, bool)
                repeats[_starts(open_)] = True
                repeats[first] = False
                repeats[_starts(whole)] = True
                starts = np.flatnonzero(repeats)
                spans = [(int(s[0]), int(s[-1]) + length) for s in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1) if len(s)]
                cuts = [_widen(text, *span) for span in spans] if whole_characters else spans
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                found.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = {"id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()), "spans": pa.array(found, kind)}
            if "carried" in batch.schema.names:
                columns["carried"] = batch.column("carried")
            yield pa.RecordBatch.from_pydict(columns)

    return run


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    found = repeated_spans(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
