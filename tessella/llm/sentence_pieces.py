"""Encode and decode texts with a SentencePiece model file through the ``tokenizers`` library.

``build_tokenizer`` parses the model file and rebuilds it: the normaliser, the word-start marker, the
piece scores (unigram models keep them; BPE models turn them into merge ranks), and the byte
fallback.  Texts are cut at single spaces, where the marker begins a new word, provided that no piece of the
vocabulary reaches across; each distinct word is encoded once per task, in multithreaded batches.

Parity: every distinct word is also encoded by the ``sentencepiece`` library, and ``parity`` is false for
documents with a word on which the two differ.

Null and empty texts have no ids and decode to an empty text.  Repeated rows and ids are encoded row
by row.  Texts with leading, trailing or double spaces are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from .common import map_batches, table

MARK = "▁"
#: distinct words whose ids a task keeps, about 50 MB
KEPT_WORDS = 200_000
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def parse_model(data: bytes) -> model_pb2.ModelProto:
    """The protobuf message of a model file."""
    proto = model_pb2.ModelProto()
    proto.ParseFromString(data)
    return proto


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Every way to join two pieces to a third, best-scored result first."""
    found = []
    for piece, i in pieces.items():
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            if left in pieces and right in pieces:
                found.append((-scores[i], pieces[left], pieces[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """The same tokenizer in the ``tokenizers`` library, from the bytes of a model file."""
    proto = parse_model(data)
    spec, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if kind not in (UNIGRAM, BPE):
        raise ValueError(f"only unigram and BPE models are supported, not type {kind}")
    scores = [p.score for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    fallback = any(p.type == BYTE for p in proto.pieces)
    if kind == UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk_id=unknown, byte_fallback=fallback)
    else:
        joined = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER)}
        model = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)}, _merges(joined, scores),
                           unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if spec.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    return tokenizer


class SentencePieceCodec:
    """Encodes and decodes whole texts with one model."""

    def __init__(self, data: bytes):
        proto = parse_model(data)
        self.tokenizer = build_tokenizer(data)
        self.original = SentencePieceProcessor(model_proto=data)
        spec = proto.normalizer_spec
        self._prefix = spec.add_dummy_prefix
        self._exact = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        across = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces if p.type in (NORMAL, USER))
        self._by_word = self._exact and self._prefix and not across and not proto.trainer_spec.treat_whitespace_as_suffix
        self._bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                       else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(MARK, " ").encode()
                       for p in proto.pieces]
        self._known: dict[str, bytes] = {}
        self._unequal: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        fast = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        for word, mine, theirs in zip(words, fast, self.original.encode(words, num_threads=1), strict=True):
            if mine.ids != theirs:
                self._unequal.add(word)
            self._known[word] = np.array(mine.ids, "<i4").tobytes()

    def _simple(self, text: str) -> bool:
        return self._by_word and not (text.startswith(" ") or text.endswith(" ") or "  " in text)

    def encode_batch(self, texts: list[str | None]) -> list[tuple[np.ndarray, bool]]:
        """(ids, parity) of each text."""
        parts = [[] if not t else t.split(" ") if self._simple(t) else [t] for t in texts]
        if len(self._known) > KEPT_WORDS:
            self._known, self._unequal = {}, set()
        self._learn(list({w for words in parts for w in words if w not in self._known}))
        known, unequal = self._known, self._unequal
        return [(np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4"),
                 not unequal or unequal.isdisjoint(words)) for words in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: pieces joined, markers as spaces, without the space the model put in front."""
        raw = b"".join(map(self._bytes.__getitem__, ids.tolist()))
        text = raw.decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text

    def normalised(self, text: str | None) -> str:
        """What decoding should give back."""
        return text or "" if self._exact else self.original.normalize(text or "").replace(MARK, " ").strip(" ")


@lru_cache(maxsize=2)
def _codec(path: str) -> SentencePieceCodec:
    with open(path, "rb") as f:
        return SentencePieceCodec(f.read())


def encode_documents(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_pieces, pieces (the ids), round_trip and parity.

    ``round_trip`` says whether decoding the ids gives the normalised text back.  Spark sends the model file to
    the executors.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                ids, texts = (c.slice(start, 250).to_pylist() for c in batch.columns)
                done = codec.encode_batch(texts)
                sizes = [len(x) for x, _ in done]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                values = pa.array(np.concatenate([x for x, _ in done]).astype(np.int32))
                same = [codec.decode(x) == codec.normalised(t) for (x, _), t in zip(done, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, values),
                     pa.array(same), pa.array([p for _, p in done])],
                    ["doc_id", "n_pieces", "pieces", "round_trip", "parity"])

    return map_batches(documents.select(F.col(doc_id).cast("bigint"), text), encode,
                       "doc_id bigint, n_pieces bigint, pieces array<int>, round_trip boolean, parity boolean")


def sentence_pieces_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, with the round trip and the parity of each.

    ``model_path`` is a SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(table(spark, data_dir, "documents"), model_path)
