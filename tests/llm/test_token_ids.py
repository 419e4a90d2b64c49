"""Packed token ids: exact round trips, and equality with whole-text encoding."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orchard.llm import simple8b
from orchard.llm.token_ids import WordEncoder, chunk_ids, default_tokenizer, read_token_files, write_token_files
from tests.llm.texts import documents, prose

RNG = np.random.default_rng(5)
ODD = [None, "", " ", "a", "  a  b\n c\t d  x ", "don't 've  ' s", "a \n b", " lead", "trail ", "\x1c a　b", "x y z", "<|endoftext|> x"]
ODD += ["stone river<|endoftext|>stone river", "<|endoftext|>", "river <|endoftext|"]


@pytest.mark.parametrize(
    "values",
    [
        np.zeros(0),
        np.zeros(5000),
        RNG.integers(0, 50_000, 10_001),
        2 ** RNG.uniform(0, 63.9, 20_000),
        np.array([2**64 - 1, 0, 2**60, 2**60 - 1], np.uint64),
    ],
)
def test_simple8b_round_trip(values):
    values = values.astype(np.uint64)
    assert (simple8b.unpack(simple8b.pack(values)) == values).all()


def test_words_encode_like_whole_texts():
    with open(default_tokenizer(), encoding="utf-8") as f:
        content = f.read()
    whole = Tokenizer.from_str(content)
    texts = ODD + [prose(i, 300) for i in range(20)]
    encoder = WordEncoder(content, max_words=50)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_files_hold_documents_in_order(spark, tmp_path):
    texts = ODD + [prose(i, 2000 * (i % 3) + 1) for i in range(30)]
    folder = str(tmp_path / "ids")
    write_token_files(documents(spark, texts, 7), ["doc_id"], default_tokenizer(), folder)
    whole = Tokenizer.from_file(default_tokenizer())
    start = 0
    found = read_token_files(spark, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == list(range(len(texts)))
    for row, text in zip(found, texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    chunk = spark.read.parquet(folder).first().asDict()
    assert sum(map(len, chunk_ids(chunk))) == chunk["n_ids"]


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path / "ids")
    write_token_files(documents(spark, []), ["doc_id"], default_tokenizer(), folder)
    assert read_token_files(spark, folder).count() == 0
