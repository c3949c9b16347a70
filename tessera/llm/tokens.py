"""Token ids of whole texts from a tokenizer file, remembering words already seen."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from itertools import islice

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "word_bpe_49k.json"


#: A word of Latin letters and the run of marks after it.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?#*$%&]+)?")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _PieceIds(dict):
    """Ids by piece, found when first asked for.

    A plain word has no case and parts from the marks after it, so it is looked up alone and goes to the tokenizer's
    model directly. Where that would not give the tokenizer's own ids for some samples, it is not done.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self._tokenizer, self._model = tokenizer, tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        samples = ["a", "word", "Unbelievable.", "STRAßE&&&", "éÀ,", "señor.%%%", "of!?"]
        self._plain = True
        self._plain = all(self[piece] == self._whole(piece) for piece in samples)
        self.clear()
        self[""] = b""

    def __missing__(self, piece: str) -> bytes:
        match = _WORD.fullmatch(piece) if self._plain else None
        if match is None:
            ids = self._whole(piece)
        elif (word := match[1].lower()) != piece:
            ids = self[word] + self[match[2] or ""]
        else:
            tokens = self._model.tokenize(word if word.isascii() else word.translate(self._bytes))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self[piece] = ids
        return ids

    def _whole(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()

    def forget_later_half(self) -> None:
        kept = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(kept)


class WordEncoder:
    """Encodes texts piece by piece with a tokenizer that drops white space and never joins across it.

    Its ids for a text are then those of the text's space-separated pieces in turn. Of more than ``remember`` pieces
    the earlier half stays, which has the frequent ones.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._ids = _PieceIds(Tokenizer.from_file(path))
        self._remember = remember

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids per text; null counts as empty."""
        if len(self._ids) > self._remember:
            self._ids.forget_later_half()
        find = self._ids.__getitem__
        return [b"".join(map(find, (text or "").replace("\n", " ").split(" "))) for text in texts]


@cache
def shared_encoder(path: str) -> WordEncoder:
    """The process's encoder for a file, so that a worker's later tasks know the words of its earlier ones."""
    return WordEncoder(path)
