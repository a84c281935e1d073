"""Byte-level BPE through sentencepiece: texts to token ids, and ids back to the exact bytes.

The sentencepiece model is written down directly from a vocabulary of ranked
byte strings. Every byte stands for one printable character, so a token is a
piece of such characters; its score is its negative rank, so that sentencepiece
makes the same merges in the same order. The normaliser changes nothing. Texts
are first cut where the vocabulary's split pattern says, and each part is
encoded on its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.packing import SPLIT_PATTERN
from rollcall.llm.tables import slices, utf8

UNKNOWN = "<unk>"  # sentencepiece asks for such a piece; every byte is known, so it is never used
KEPT_PARTS = 300_000  # parts of texts whose ids a worker remembers, each of at most KEPT_BYTES
KEPT_BYTES = 64
_encoders: dict[bytes, _Encoder] = {}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, otherwise the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens of a vocabulary file (lines of a base64 token and its rank), by rank; ranks are 0, 1, 2 and so on."""
    with open(rank_file, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    tokens = [ranked[i] for i in range(len(ranked))]
    if missing := {bytes([b]) for b in range(256)} - {*tokens}:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    return tokens


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is tokens[i]."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    characters = byte_characters()
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    model.pieces.add(piece=UNKNOWN, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class _Encoder(dict):
    """Ids of the parts of texts, as little-endian 32-bit numbers; frequent parts are encoded once."""

    def __init__(self, model: bytes, pattern: str):
        import regex
        import sentencepiece

        self.parts = regex.compile(pattern).findall
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.shown = {b: c for b, c in enumerate(byte_characters())}

    def __missing__(self, part: str) -> bytes:
        raw = part.encode()
        ids = np.array(self.encode(raw.decode("latin-1").translate(self.shown)), "<i4").tobytes()
        if len(raw) <= KEPT_BYTES:
            if len(self) >= KEPT_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, self.parts((text or b"").decode("utf-8", "replace"))))


def encode_texts(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids (array of int) for every row of ``documents`` (doc_id, text, ...).

    A null or empty text has no ids. Rows that repeat an id are encoded each.
    Special tokens are not recognised: their text is encoded like any other.
    """
    model = documents.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(rank_file)))  # about a megabyte
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.value not in _encoders:
            _encoders[model.value] = _Encoder(model.value, pattern)
        encoder = _encoders[model.value]
        for batch in slices(batches, "text"):
            found = [encoder.ids(text) for text in utf8(batch.column("text"))]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def _joined(pieces: pa.BinaryArray) -> bytes:
    """All pieces of a newly made array one after another, as they lie in memory."""
    _, ends, data = pieces.buffers()
    return data.to_pybytes()[: np.frombuffer(ends, np.int32)[len(pieces)]] if len(pieces) else b""


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids, ...) as doc_id, ids and ``decoded``, the bytes that the ids stand for; none for null ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(read_ranks(rank_file)))
    bytes_of = {ord(c): b for b, c in enumerate(byte_characters())}
    pieces = [model.id_to_piece(i).translate(bytes_of).encode("latin-1") for i in range(model.get_piece_size() - 1)]
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for batch in batches:
            texts = [_joined(table.take(ids.values)) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")
