"""Token ids of whole texts as packed little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import sys
from array import array
from functools import lru_cache
from string import punctuation

#: A worker keeps the ids of so many words at most, and of none longer than this: some tens of megabytes.
CACHED_WORDS = 150_000
CACHED_LENGTH = 40
#: Control characters that str.split takes for white space and the tokenizers' patterns do not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_PROBE = "Ab cde, fg.$$$ École"


def _pack(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Encoder(dict):
    """Encode texts with a tokenizers file, each distinct word once while it stays in the cache.

    The cache holds only for a tokenizer that drops white space and treats letters and the
    punctuation after them apart. That is tried when the file is loaded; with any other
    tokenizer each text is encoded as a whole. Either way the ids are those of ``encode``.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, bytes] = {}
        parts = ["ab", "cde", ",", "fg", ".$$$", "école"]
        self.by_word = self._whole(_PROBE) == b"".join(map(self._whole, parts))
        bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(x): bytes_as_text.pre_tokenize_str(x)[0][0] for x in map(chr, range(256)) if x.isalpha()}
        self.plain = self.by_word and all(self._bare(x) == self._whole(x) for x in ("ab", "cde", "ÇÀñß"))

    def _whole(self, text: str) -> bytes:
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _bare(self, word: str) -> bytes:
        """The ids of a word of Latin-1 letters, straight from the tokenizer's vocabulary."""
        word = word.lower()
        return _pack([token.id for token in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))])

    def _piece(self, piece: str) -> bytes:
        """The ids of a run of letters or of the punctuation after one."""
        try:
            piece.encode("latin-1")
        except UnicodeEncodeError:
            return self._whole(piece)
        return self._bare(piece) if self.plain and piece.isalpha() else self._whole(piece)

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_LENGTH:
            return self._whole(word)
        core = word.rstrip(punctuation)
        if core.isalpha():
            key = core.lower() if core.isascii() else core
            ids = self.pieces.get(key)
            if ids is None:
                ids = self.pieces[key] = self._piece(key)
            if len(core) < len(word):
                tail = word[len(core):]
                ids += self.pieces.get(tail) or self.pieces.setdefault(tail, self._piece(tail))
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty."""
        if not text:
            return b""
        if not self.by_word or any(x in text for x in _NOT_SPACE):
            return self._whole(text)
        if len(self) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _load(path: str) -> Encoder:
    return Encoder(path)


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizers file, kept for later tasks of the same Python worker.

    Its own threads are switched off: Spark already runs one task per core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _load(path)


def release_encoders() -> None:
    """Let go of the encoders that earlier tasks left in this Python worker.

    Tasks of other kinds that need much memory call this first; a later encoding task loads its file again.
    """
    _load.cache_clear()
