"""A fixed public piece vocabulary, read once on the driver and shipped with the tasks."""

from __future__ import annotations

from dataclasses import dataclass

from flowforest.llm.text import tokenizer_file

#: Stands for a space in the vocabulary's pieces; it opens every word.
SPACE_MARK = "▁"
PIECE_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceVocabulary:
    """Text pieces by id. ``pieces`` holds ordinary pieces only, ``bytes_`` the 256 byte pieces."""

    pieces: dict[str, int]
    bytes_: tuple[int, ...]
    size: int


def read_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Read the pieces of a SentencePiece model file (default: the 32k model of TOKENIZER_DIR)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or tokenizer_file(PIECE_MODEL))
    ids = range(model.get_piece_size())
    ordinary = {
        model.id_to_piece(i): i
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    as_bytes = tuple(i for i in ids if model.is_byte(i))
    return PieceVocabulary(ordinary, as_bytes, len(ids))
