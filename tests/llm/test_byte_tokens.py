"""Chunked byte-level BPE against the tiktoken library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from llm.corpus_rows import documents, made_up_texts

from trafficlens.llm import byte_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def awkward_texts() -> list[str]:
    """Long runs of one kind, contractions and white space that chunk borders fall into."""
    rng = random.Random(3)
    parts = ["a", "the", " ", "   ", "\n", "\t\n", "'re", "'", "''", "!!", "é", "漢字", "🙂", "12", "<|endoftext|>",
             "a" * 70, "'" * 50, " " * 60]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(60)]


@pytest.mark.parametrize("chunk,overlap", [(16, 8), (100, 30), (1 << 16, 1 << 10)])
def test_chunks_encode_like_the_whole_text(spark, chunk, overlap):
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.PATTERN, special_tokens={},
                              mergeable_ranks=byte_tokens.read_ranks(RANKS))
    texts = [*made_up_texts(), *awkward_texts()]
    docs = documents(spark, texts).withColumnRenamed("score", "ids")
    got = byte_tokens.decode(byte_tokens.encode(docs, RANKS, chunk=chunk, overlap=overlap), RANKS).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert r.ids == whole.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "") and r["items"] == "own"


def byte_tokens_of(ids: list[int]) -> str:
    token = {rank: value for value, rank in byte_tokens.read_ranks(RANKS).items()}
    return b"".join(token[i] for i in ids).decode()


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "x y " * 50), (1, "x y " * 50), (None, "x y " * 50), (None, None)]
    got = byte_tokens.encode(spark.createDataFrame(rows, "doc_id long, text string"), RANKS, chunk=20, overlap=8).collect()
    assert sorted((r.text or "", byte_tokens_of(r.ids)) for r in got) == sorted((t or "", t or "") for _, t in rows)
    empty = byte_tokens.encode(documents(spark, empty=True), RANKS)
    assert byte_tokens.decode(empty, RANKS).count() == 0
