"""Encoding, counting and packing against the public tokenizer libraries. All texts are made up for the tests."""

import base64
import random
from collections import defaultdict

import numpy as np
import pytest

from storeroom.llm.byte_pairs import SPLIT_PATTERN, encode_texts, load_encoder
from storeroom.llm.packing import SquaresPacker, pack_documents
from storeroom.llm.tables import tokenizer_file
from storeroom.llm.word_counts import count_tokens

RANDOM = random.Random(3)
TEXTS = [
    None,
    "",
    " ",
    "\n \n\n  a  b \t c \n",
    "don't WE'LL 's 12345 x_y",
    "a\x1cb\x85c\xa0d e",
    "ΑΣ ΣΑΣ. İ é ǅ ﬁ",
    "日本語テキスト 🙂🙂🙂 -----",
    "x<|endoftext|>y <|startoftext|><|startoftext|>",
    "ab" * 1500,
    "word " * 9000,
    *("".join(RANDOM.choice(" \n\t ab'sé1!<|Σ") for _ in range(RANDOM.randint(1, 60))) for _ in range(300)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = SPLIT_PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = encode_texts(docs, path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_a_long_piece_without_white_space_is_exact():
    encoder = load_encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "".join(RANDOM.choice("abcde") for _ in range(900))
    short, long = encoder.encode_pieces([text.encode()])[0], encoder.encode_long(text.encode())
    assert short == long


@pytest.fixture(scope="module")
def word_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_counts_equal_the_library(docs, word_ids):
    rows = count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert (row.n_tokens, row.n_bytes) == (len(word_ids[row.doc_id]), len((TEXTS[row.doc_id] or "").encode()))


def test_packed_pieces_hold_every_id_once(docs, word_ids):
    rows = pack_documents(docs.repartition(2), tokenizer_file("word_bpe_49k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        pieces[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, len(ids)))
    for doc, expected in enumerate(word_ids):
        joined = [i for _, ids in sorted(pieces[doc]) for i in ids]
        copies = 2 if doc == 4 else 1
        assert sorted(joined) == sorted((expected + [2]) * copies)
        assert copies == 2 or joined == expected + [2]
    fills = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert 0 < end <= 4096
        fills.append(end)
    assert sum(fill < 4096 for fill in fills) <= 2  # one a task


def test_packer_prefers_the_level_with_the_smallest_sum_of_squares():
    packer = SquaresPacker(10)
    assert packer.place("a", 6) is None
    assert packer.place("b", 6) is None
    assert packer.place("c", 4) == ["b", "c"]
    assert packer.levels.nonzero()[0].tolist() == [6]


def test_sequences_closed_for_memory_are_full():
    packer = SquaresPacker(10)
    for doc, length in enumerate([7, 8, 6, 7]):
        assert packer.place((doc, 0, bytes(range(4 * length))), length) is None
    closed = [packer.close_fullest()]
    assert packer.n_open == packer.levels.sum() == 3
    closed += packer.finish()
    assert [sum(len(ids) for _, _, ids in sequence) for sequence in closed] == [40, 40, 32]
    pieces = sorted(piece for sequence in closed for piece in sequence)
    for doc, length in enumerate([7, 8, 6, 7]):
        own = [(start, ids) for d, start, ids in pieces if d == doc]
        assert b"".join(ids for _, ids in own) == bytes(range(4 * length))
        assert [start for start, _ in own] == [sum(len(ids) // 4 for _, ids in own[:i]) for i in range(len(own))]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert count_tokens(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
