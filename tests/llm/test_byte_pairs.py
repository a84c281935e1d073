"""Token ids against the tokenizer that defines them, and back to the exact bytes. All texts are made up for the tests."""

import os
import random

import pytest
import tiktoken

from rollcall.llm import byte_pairs, packing, queries


@pytest.fixture(scope="module")
def tokenizer():
    tokens = byte_pairs.read_ranks(queries.tokenizer_file())
    return tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def texts():
    r = random.Random(3)
    odd = [None, "", " ", "\n\n\t x", "<|endoftext|> <unk> <s>", "it's we'LL 12½³   x\u0000\u001c\u0085", "привет, мир  ! ", "👩‍👩‍👧 é ▁▁ ﻿", "a" * 5000]
    return odd + ["".join(r.choices("aab \n'sé漢1.", k=r.randint(1, 80))) for _ in range(300)]


def test_ids_are_the_tokenizers_and_decode_to_the_text(spark, tokenizer):
    rows = [(i, t, "x", [1]) for i, t in enumerate(texts())] + [(0, "repeated id", None, None), (None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids array<int>").repartition(3)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, queries.tokenizer_file()), queries.tokenizer_file()).collect()
    want = sorted((i or 0, tokenizer.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    assert sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in found) == want


def test_a_million_blanks(spark, tokenizer):
    documents = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, queries.tokenizer_file()), queries.tokenizer_file()).first()
    assert bytes(found.decoded) == b"a" + b" " * 1_000_000 + b"b"
    assert found.ids == tokenizer.encode_ordinary("a") + tokenizer._encode_single_piece(" " * 999_999) + tokenizer.encode_ordinary(" b")


def test_every_token_encodes_to_itself():
    import sentencepiece

    tokens, shown = byte_pairs.read_ranks(queries.tokenizer_file()), byte_pairs.byte_characters()
    model = sentencepiece.SentencePieceProcessor(model_proto=byte_pairs.sentencepiece_model(tokens))
    assert model.encode(["".join(shown[b] for b in t) for t in tokens]) == [[i] for i in range(len(tokens))]


def test_empty_table_and_incomplete_vocabulary(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(empty, queries.tokenizer_file()), queries.tokenizer_file()).count() == 0
    (tmp_path / "few").write_bytes(b"YQ== 0\n")
    with pytest.raises(ValueError):
        byte_pairs.read_ranks(os.fspath(tmp_path / "few"))
