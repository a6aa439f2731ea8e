"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates all vocabulary pieces in a word, and
dynamic programming carries only the best score and its number of pieces.
Ties go to the longer last piece, as in SentencePiece's unigram encoder.
Unknown characters cost the lowest score less ten; they count as their UTF-8
bytes if the model falls back to bytes, otherwise a run counts as one.

No piece spans a word start, so words are counted one by one and their counts
cached.  Scores are summed in double precision.  Null and empty text: 0.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_CACHED_WORDS = 500_000


class PieceCounter:
    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        pieces = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in ids
            if not (sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        self.byte_fallback = any(sp.is_byte(i) for i in ids)
        self.unknown = min(pieces.values()) - 10.0
        self.single = {p for p in pieces if len(p) == 1}
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.normalize = sp.normalize
        crossing = any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.words = (lambda text: [text]) if crossing else re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+").findall
        self.cache: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        cache, total = self.cache, 0
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        for word in self.words(self.normalize(text)):
            n = cache.get(word)
            if n is None:
                n = self._count_word(word)
                if len(word) < 100:
                    cache[word] = n
            total += n
        return total

    def _count_word(self, word: str) -> int:
        if not self.single.issuperset(word):
            return self._count_with_unknown(word)
        best, count = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for last, (size, score) in self.matches.iter(word):
            found = best[last + 1 - size] + score
            if found > best[last + 1]:
                best[last + 1], count[last + 1] = found, count[last + 1 - size] + 1
        return count[-1]

    def _count_with_unknown(self, word: str) -> int:
        best, count, unknown = [0.0], [0], [False]

        def open_next() -> None:
            """Add the node after the next character, reached as unknown if no piece is that character."""
            char = word[len(best) - 1]
            if char in self.single:
                best.append(float("-inf"))
                count.append(0)
                unknown.append(False)
            else:
                more = len(char.encode("utf-8", "replace")) if self.byte_fallback else int(not unknown[-1])
                best.append(best[-1] + self.unknown)
                count.append(count[-1] + more)
                unknown.append(True)

        for last, (size, score) in self.matches.iter(word):
            while len(best) <= last + 1:
                open_next()
            start = last + 1 - size
            found = best[start] + score
            if found > best[-1] or (unknown[-1] and found == best[-1]):
                best[-1], count[-1], unknown[-1] = found, count[start] + 1, False
        while len(best) <= len(word):
            open_next()
        return count[-1]


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def model_file(folder: str | None = None) -> bytes:
    """The model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def piece_count(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Number of tokens of ``text`` as the model's vocabulary segments it best."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for batch in in_parts(batches):
            yield pa.array([counter.count(text) for text in batch.to_pylist()], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the shared 32,000-piece vocabulary."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", piece_count(spark, F.col("text"), model_file(tokenizer_dir)).alias("n_tokens"))
