"""SentencePiece encoding against the sentencepiece library, and alignment against plain counting."""

import bisect
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tierwise.llm import sentence_pieces, token_alignment

# Made-up texts: odd spaces, characters outside the vocabulary, special tokens' strings and long runs.
ODD = ["", None, " ", "   a  b ", "▁", "x▁y", "a" * 3001, " " * 501 + "b", "ab" * 999, "\n\n\t x\r\n", "日本語テキスト漢字" * 30,
       "🙂🙃x", "<|endoftext|> </s><s><unk><0x0A>", "=-" * 700, "\x1c a\x1d\x85b\x00", "i​ c\xa0d　e", "é é ﬁ"]


def random_texts(n):
    chosen = random.Random(7)
    alphabets = ["ab", "abc ", "theinradon ", "aàé漢字🙂 \n", ".,-_=*#/ ", "0123456789 ", "\x1c\x85 \xa0 \n\ta"]
    return ["".join(chosen.choices(chosen.choice(alphabets), k=chosen.randint(1, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.model_file())


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces.tokenizer(sentence_pieces.model_file())


def ids_of(pieces, texts):
    return [np.frombuffer(x, "<i4").tolist() for x in pieces.encode(texts)]


def test_pieces_equal_the_library(library, pieces):
    spaces = [" " * n + end for n in range(70) for end in ("", "a", "the x", "\n")]
    texts = ODD + spaces + random_texts(3000)
    assert ids_of(pieces, texts) == library.encode([t or "" for t in texts])


def test_merges_that_open_better_pairs_keep_their_order(library, pieces):
    chosen = random.Random(3)
    parts = [library.id_to_piece(chosen.randrange(259, 32000)).replace("▁", "") for _ in range(4000)]
    texts = ["".join(chosen.choices(parts, k=2)) * chosen.randint(2, 30) for _ in range(4000)]
    assert ids_of(pieces, texts) == library.encode(texts)


def test_any_ids_decode_as_in_the_library(library, pieces):
    chosen = random.Random(5)
    some = [[chosen.randrange(chosen.choice((300, 32000))) for _ in range(chosen.randint(0, 12))] for _ in range(5000)]
    assert [pieces.decode(x) for x in some] == [library.decode(x) for x in some]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests(spark, scratch_dir, library):
    texts = [*ODD, "again", "again"]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    expected = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        expected[i] = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    found = sentence_pieces.piece_digests(spark, scratch_dir)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def plain_alignment(text, tokenizer, library):
    """Tokens, groups and links of one text, found by comparing all token ends."""
    alphabet = token_alignment.byte_alphabet()
    a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, library.encode(text or "")
    a_bytes = [bytes(map(alphabet.get, tokenizer.id_to_token(i))) for i in a]
    b_bytes = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
               else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
        return 0, 0, [], Counter()
    a_ends, b_ends = (np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes))
    cuts = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in cuts]
    for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
        for i, end in zip(ids, ends):
            groups[bisect.bisect_left(cuts, end)][side].append(i)
    return len(a), len(b), groups, Counter((x, y) for one, other in groups for x in one for y in other)


def test_alignments_equal_plain_counting(spark, scratch_dir, library, monkeypatch):
    tokenizer = Tokenizer.from_str(token_alignment.tokenizer_file())
    tokenizer.encode_special_tokens = True
    texts = [*ODD, *random_texts(150), "the same text", "the same text"]
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    plain = [plain_alignment(text, tokenizer, library) for text in texts]
    counts = Counter(pair for *_, links in plain for pair in links)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = {}
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[i] = (n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
                       sum(n * counts[p] for p, n in links.items()), sha(text) if text else "")
    for limit in (None, 0):  # counts broadcast, then links shuffled to them
        if limit is not None:
            monkeypatch.setattr(token_alignment, "bounded_broadcast", lambda df: df)
        found = token_alignment.document_alignments(spark, scratch_dir).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_long_groups_stay_small(library):
    aligner = token_alignment._aligner(token_alignment.tokenizer_file(), sentence_pieces.model_file())
    a = np.arange(20_000) % 3
    b = np.arange(20_000) % 2
    group, count = np.zeros(20_000, np.int64), np.array([20_000])
    doc, a_ids, b_ids, links = aligner._pairs(a, group, count, b, group, count, np.array([0]))
    assert len(links) == 6 and links.sum() == 20_000**2 and set(zip(a_ids, b_ids)) == {(x, y) for x in range(3) for y in range(2)}


def test_each_different_word_is_encoded_once(library, monkeypatch):
    aligner = token_alignment._aligner(token_alignment.tokenizer_file(), sentence_pieces.model_file())
    encode, seen = aligner.b._merge, []
    monkeypatch.setattr(aligner.b, "_merge", lambda words: seen.extend(words) or encode(words))
    texts = ["red green red", "green  red blue ", None, "", "red green"] * 3
    found = [row for part in aligner.align(texts) for row in part.to_pylist()]
    assert sorted(seen) == sorted({"▁red", "▁green", "▁▁red", "▁blue", "▁"})
    assert [row["n_b"] for row in found] == [len(library.encode(text or "")) for text in texts]


@pytest.mark.parametrize("query", [sentence_pieces.piece_digests, token_alignment.document_alignments])
def test_empty_table(spark, scratch_dir, query):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert query(spark, scratch_dir).collect() == []
