import os

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tierwise.llm import byte_bpe, piece_counts

TEXTS = [
    None, "", " ", "a", "It's  two   spaces\n\n and don't", "x" * 700, "ab" * 400, "\x1c!\x1f a", "日本語 çà 🎉🎉", "1234567890 " * 40,
    "the same the same the same", "tab\tend   ", " " * 300,
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.rank_file()


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, ranks):
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    ids = docs.select("i", "text", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(spark, F.col("ids"), ranks).alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "").encode()


def test_counts_equal_a_unigram_encoder():
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(piece_counts.model_file(os.environ["TOKENIZER_DIR"]))
    model.trainer_spec.model_type = 1  # read the same pieces and scores as a unigram vocabulary
    for piece in model.pieces:
        piece.score = max(piece.score, -32_000)  # single precision could not tell apart sums with lower scores
    blob = model.SerializeToString()
    encoder, counter = sentencepiece.SentencePieceProcessor(model_proto=blob), piece_counts.PieceCounter(blob)
    assert [counter.count(t) for t in TEXTS] == [len(encoder.encode(t or "")) for t in TEXTS]
