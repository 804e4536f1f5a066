"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

Each vocabulary entry becomes a sentencepiece piece in which every byte stands
as one character, scored by its negative rank, so that sentencepiece merges
the same pairs in the same order as the rank file asks. There is no
normalisation and no dummy prefix.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from flowlens.llm.batches import with_columns

#: Pre-tokens: contractions, then letters, digits or other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character U+0100 + b, which no normalisation or white-space rule touches.
_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))
_BYTE_OF_CHARACTER = {0x100 + b: b for b in range(256)}
_REMEMBERED = 60_000
_LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank per line), in rank order without gaps."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"ranks of {path} are not 0..{len(ranked) - 1}")
    return [ranked[i] for i in range(len(ranked))]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i + 1 is token i; piece 0 is the unknown piece."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(vocabulary) + 1
    for name in ("bos_id", "eos_id", "pad_id"):
        setattr(model.trainer_spec, name, -1)
    model.trainer_spec.unk_id = 0
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_as_characters(token), score=-float(rank))
    return model.SerializeToString()


def _as_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _CHARACTERS)[0]


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class _PretokenIds(dict):
    """Piece ids of pre-tokens, remembered; those that merging can't reach as a whole are known from the start.

    Ids are kept as the bytes of 32-bit numbers, which take far less memory than Python's.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = _processor(model)
        pieces = [self.processor.id_to_piece(i) for i in range(1, self.processor.get_piece_size())]
        merged = self.processor.encode(pieces, num_threads=1)
        self.whole = {piece: array("i", [i]).tobytes() for i, (piece, ids) in enumerate(zip(pieces, merged, strict=True), 1) if len(ids) > 1}

    def learn(self, pretokens: set[str]) -> None:
        """Encode the pre-tokens that aren't known yet, all in one call."""
        if len(self) > _REMEMBERED:
            self.clear()
        new = [p for p in pretokens if p not in self]
        pieces = [_as_characters(p.encode()) for p in new]
        encoded = self.processor.encode(pieces, num_threads=1)
        data, start = array("i", chain.from_iterable(encoded)).tobytes(), 0
        for pretoken, piece, ids in zip(new, pieces, encoded, strict=True):
            end = start + 4 * len(ids)
            self[pretoken] = self.whole.get(piece) or data[start:end]
            start = end

    def forget_long(self, pretokens: set[str]) -> None:
        for pretoken in pretokens:
            if len(pretoken) > _LONGEST_REMEMBERED:
                self.pop(pretoken, None)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text; a null text has none, as an empty one.

    Every match of the split pattern is encoded by itself, and one that is in
    the vocabulary is that one token; strings that look like special tokens
    are ordinary text. `ranks_path` is read here, and its model (under 1 MB)
    goes to the tasks as a broadcast.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_path)))

    def prepare():
        split = regex.compile(SPLIT_PATTERN).findall
        known = _PretokenIds(model.value)

        def encode_all(texts: pa.Array) -> list[pa.Array]:
            rows = [split(t or "") for t in texts.to_pylist()]
            distinct = set().union(*rows)
            known.learn(distinct)
            encoded = [b"".join(map(known.__getitem__, row)) for row in rows]
            known.forget_long(distinct)
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            return [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(np.frombuffer(b"".join(encoded), np.int32) - 1))]

        return encode_all

    return with_columns(docs, f"`{ids}` array<int>", prepare, text, arrow=True)


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with the bytes that the token ids stand for: the pieces of the model, each character back to its byte.

    Null or empty ids give no bytes; an id outside the vocabulary is an error.
    Tasks get the bytes of all pieces (under 1 MB) and needn't load the model.
    """
    processor = _processor(sentencepiece_model(read_ranks(ranks_path)))
    size = processor.get_piece_size()
    shared = docs.sparkSession.sparkContext.broadcast(pa.array([processor.id_to_piece(i).translate(_BYTE_OF_CHARACTER).encode("latin-1") for i in range(1, size)], pa.binary()))

    def prepare():
        pieces = shared.value

        def decode_all(rows: pa.ListArray) -> list[pa.Array]:
            lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            return [pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(rows.flatten())), b"")]

        return decode_all

    return with_columns(docs, f"`{decoded}` binary", prepare, ids, arrow=True)
