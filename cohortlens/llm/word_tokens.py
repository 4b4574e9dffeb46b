"""Token ids of whole texts from a `tokenizers` file, encoding each distinct word once per worker.

Both kinds of tokenizer used here split a text into words before merging, and no word crosses a space that stands
between two other characters. So a text is cut at such spaces, each distinct piece is encoded once by the
library's own model, and the ids of a text are the joined ids of its pieces. Results equal those of
`Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

# Marks the first piece of a text, which no space precedes; it cannot occur in valid text.
_HEAD = "\ud800"

# Pieces made of these characters are split and merged here; any other piece goes through the whole library.
_PLAIN = re.compile("[\n\x20-\x7e¡-¬®-įı-ɏ]*").fullmatch

# Signs that often follow a word; a run of them is one word of its own.
_PUNCTUATION = ".,;:!?*$%&#)"

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

# The word patterns that the two tokenizer files state.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_CASE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_others = [b for b in range(256) if b not in _printable]
#: Byte-level tokenizers write each byte as a visible character: itself if printable, else one from U+0100 on.
BYTE_CHARACTERS = {b: chr(b) for b in _printable} | {b: chr(0x100 + i) for i, b in enumerate(_others)}


class _Unclean(Exception):
    """A piece that starts or ends with white space cannot be encoded apart from its neighbours."""


class WordTokenizer(dict):
    """Encodes texts; a dictionary of the ids of recent pieces.

    When it holds max_pieces it starts anew, and takes pieces still in use from the generation before.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self.special = [x["content"] for x in settings["added_tokens"]]
        self.keeps_spaces = settings["normalizer"] is None
        self.find_words = regex.compile(BYTE_LEVEL_WORDS if self.keeps_spaces else LOWER_CASE_WORDS).findall
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merge = self.tokenizer.model.tokenize
        self.space = BYTE_CHARACTERS[0x20] if self.keeps_spaces else ""
        self.max_pieces = max_pieces
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            characters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found = self.words[word] = self._pack([t.id for t in self.merge(characters)])
        return found

    def _piece(self, piece: str, first: bool) -> bytes:
        """Ids of a piece; all but the first piece of a text follow a space."""
        text = " " + piece if self.keeps_spaces and not first else piece
        if _PLAIN(piece) and not any(x in piece for x in self.special):
            return b"".join(map(self._word, self.find_words(text if self.keeps_spaces else text.lower())))
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _store(self, piece: str, ids: bytes) -> bytes:
        if len(self) >= self.max_pieces:
            self.older = dict(self)
            self.clear()
            self.words.clear()
        self[piece] = ids
        return ids

    def __missing__(self, piece: str) -> bytes:
        if (ids := self.older.get(piece)) is not None:
            return self._store(piece, ids)
        if piece.isalpha() and (piece.isascii() or _PLAIN(piece)):  # a single word
            characters = piece if self.keeps_spaces else piece.lower()
            if not piece.isascii():
                characters = characters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = array(self.dtype.char, [t.id for t in self.merge(self.space + characters)]).tobytes()
            return self._store(piece, ids)
        stem = piece.rstrip(_PUNCTUATION)
        if stem is not piece and stem.isalpha():  # a word and the signs after it
            return self._store(piece, self[stem] + self._word(piece[len(stem) :]))
        first = piece[:1] == _HEAD
        rest = piece[1:] if first else piece
        if self.keeps_spaces and (not rest or rest[0].isspace() or rest[-1].isspace()):
            raise _Unclean
        return self._store(piece, self._piece(rest, first))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian integers of self.dtype; none for an empty or missing text."""
        if not text:
            return b""
        pieces = text.split(" ")
        pieces[0] = _HEAD + pieces[0]
        try:
            return b"".join(map(self.__getitem__, pieces))
        except _Unclean:
            first, *rest = _LONE_SPACE.split(text)
            return self._piece(first, True) + b"".join(self._piece(x, False) for x in rest)


_loaded: dict[str, WordTokenizer] = {}


def loaded_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The worker's tokenizer for this file content, kept with its cache across tasks."""
    if tokenizer_json not in _loaded:
        _loaded[tokenizer_json] = WordTokenizer(tokenizer_json)
    return _loaded[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """Content of a `tokenizers` JSON file, read once where the job starts and sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
