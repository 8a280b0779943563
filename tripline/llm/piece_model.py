"""Load a SentencePiece model and convert between text and token ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from sentencepiece import SentencePieceProcessor

from tripline.llm.batches import run_start_mask
from tripline.llm.lockstep import LockstepViterbi
from tripline.llm.viterbi import StreamingViterbi

SPACE = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


def _surface_bytes(name: str, kind: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == _BYTE:
        return bytes([int(name.strip("<>"), 16)])
    return {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(kind, name.replace(SPACE, " ")).encode()


class PieceModel:
    """A unigram or BPE model. Uses the SentencePiece library only for vocabulary lookup and normalisation."""

    def __init__(self, serialized: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        fields = [*_fields(serialized)]
        trainer_spec = dict(
            _fields(b"".join(value for number, value in fields if number == _TRAINER))
        )
        piece_types = [
            dict(_fields(value)).get(_TYPE, _NORMAL)
            for number, value in fields
            if number == _PIECES
        ]
        model_type = trainer_spec.get(_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _USER_DEFINED in piece_types:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are supported"
            )
        pieces = processor.id_to_piece([*range(len(piece_types))])
        normal_ids = [
            i for i, piece_type in enumerate(piece_types) if piece_type == _NORMAL
        ]
        self._ids = np.array([-1, *normal_ids, processor.unk_id()], np.int32)
        self._byte_ids = np.array(
            [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in range(256)
                if _BYTE in piece_types
            ]
        )
        self._surfaces = np.array([*map(_surface_bytes, pieces, piece_types)], object)
        self._leading_space = (
            b" " if processor.normalize("a").startswith(SPACE) else b""
        )
        scores = {pieces[i]: processor.get_score(i) for i in normal_ids}
        self._search = LockstepViterbi(
            StreamingViterbi(scores, by_merges=model_type == _BPE)
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalised = [self._library.normalize(text) for text in texts]
        joined = "".join(normalised)
        text_ends = np.cumsum([*map(len, normalised)], dtype=np.int64)
        symbols, offsets = self._search.pieces(joined, text_ends)
        ids = self._ids.take(symbols, mode="clip")
        is_unknown = ids == self._library.unk_id()
        if len(self._byte_ids):
            fallback_bytes = [
                joined[offset].encode() for offset in offsets[is_unknown].tolist()
            ]
            counts = np.ones(len(ids), np.int64)
            counts[is_unknown] = [*map(len, fallback_bytes)]
            ids, offsets, is_unknown = (
                np.repeat(values, counts) for values in (ids, offsets, is_unknown)
            )
            ids[is_unknown] = self._byte_ids[
                np.frombuffer(b"".join(fallback_bytes), np.uint8)
            ]
        else:
            # Without byte fallback, consecutive unknown characters in a text collapse into one unknown token.
            keep_mask = ~is_unknown | run_start_mask(ids) | np.isin(offsets, text_ends)
            ids, offsets = ids[keep_mask], offsets[keep_mask]
        return np.split(ids, np.searchsorted(offsets, text_ends))[:-1]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Out-of-vocabulary ids decode as the unknown token."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        return (
            b"".join(self._surfaces[valid_ids].tolist())
            .removeprefix(self._leading_space)
            .decode(errors="replace")
        )
