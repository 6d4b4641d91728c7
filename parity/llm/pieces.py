"""The vocabulary of a SentencePiece BPE model, as plain lookup tables for tasks."""

from __future__ import annotations

import os
from functools import lru_cache

import sentencepiece

SPACE = "▁"


def default_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceVocabulary:
    """Pieces, their scores and the ids of the single bytes.

    ``ids`` maps the text of each ordinary piece to its id; ``byte_ids[b]`` is
    the piece for byte ``b``, used for characters that no piece covers.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.scores = [model.get_score(i) for i in range(size)]
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
        self.longest = max(map(len, self.ids))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("words can't be encoded apart: a piece spans the start of a word")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary at ``path``, read once in each Python worker."""
    return PieceVocabulary(path)
