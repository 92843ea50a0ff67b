"""Encode long texts word by word, keeping the ids of words that were seen before.

A subword tokenizer treats the pieces between its fixed boundaries independently, and most words
of natural text repeat, so a task runs the tokenizer's model once per distinct word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: words in each of the two generations a task keeps, together at most about 150 MB
GENERATION = 400_000
LONGEST_KEPT = 64
#: white space on both sides of a space, or at an end: there a cut before a space may not be a boundary
_OPEN_SPACE = re.compile(r"\s \s|^ |\s $")
#: code points whose kind (letter, number, space or other) is stated below
_LATIN = re.compile("[\\x00-ɏ‐-‧€]*")
_LETTER, _NUMBER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ", "0-9\xb2\xb3\xb9\xbc-\xbe"
_BLANK = "\\t-\\r \x85\xa0"
#: the split pattern of byte-level BPE for those code points
_SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
    f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


class WordMemo(dict):
    """Results of ``encode`` by word.  When a generation is full, words not used since then are forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode, self._before = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self._before.get(word)
        if found is None:
            found = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= GENERATION:
                self._before = dict(self)
                self.clear()
            self[word] = found
        return found

    def join(self, words: list[str]) -> bytes:
        """The results of ``words`` one after the other."""
        return b"".join(map(self.__getitem__, words))


class ByteBpeEncoder:
    """A byte-level BPE tokenizer file applied to whole texts; ids equal ``Tokenizer.encode``.

    Latin texts are split as the tokenizer splits them, and each word goes to its BPE model.  Texts
    with other scripts are cut before single spaces, which the tokenizer never joins to what
    precedes them, and their pieces go through the whole tokenizer.  So do whole texts that hold the string of an
    added token, such as an end-of-text mark: it becomes that token's one id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or "(?!)")
        wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.dtype, self._code = np.dtype("<u4" if wide else "<u2"), "I" if wide else "H"
        self._model = self.tokenizer.model
        self._letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._space = self._letters(" ")[0][0]
        self._words, self._pieces = WordMemo(self._encode_word), WordMemo(self._encode_piece)

    def _pack(self, ids: list[int]) -> bytes:
        return np.asarray(array(self._code, ids)).astype(self.dtype, copy=False).tobytes()

    def _encode_word(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()
        letters = word.replace(" ", self._space) if plain else self._letters(word)[0][0]
        return self._pack([t.id for t in self._model.tokenize(letters)])

    def _encode_piece(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece):
            return self._words.join(_SPLIT.findall(piece))
        return self._pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; a null text has none."""
        if not text:
            found = b""
        elif self._added.search(text):
            found = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif _LATIN.fullmatch(text) or _OPEN_SPACE.search(text):
            found = self._encode_piece(text)
        else:
            first, *rest = text.split(" ")
            found = self._pieces.join([first, *[" " + x for x in rest]])
        return np.frombuffer(found, self.dtype)
