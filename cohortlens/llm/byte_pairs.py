"""Byte-pair encoding by speculation: propose tokens greedily, verify neighbours, merge exactly only where that fails.

A word is first cut into the longest tokens that match from its start. A sequence of tokens is the exact encoding of
its bytes if and only if each token encodes to itself and each adjacent pair encodes to itself. So all adjacent
pairs of a batch of words are checked at once against a table of known pairs; the few pairs not seen before are
merged exactly to learn their verdict. Words with an incompatible pair are merged exactly themselves. Exact merging is
that of the `tokenizers` model.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.word_tokens import BYTE_CHARACTERS, BYTE_LEVEL_WORDS

_DOUBLE_SPACE = re.compile(r"\s\s").search
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_find_words = regex.compile(BYTE_LEVEL_WORDS).findall

# A pair of tokens as one number; a token by itself is paired with _ALONE.
_PAIR_BITS = 31
_ALONE = (1 << _PAIR_BITS) - 1

# A byte that UTF-8 never uses; it ends each word of a batch, and is a token by itself.
_END = b"\xff"


def _pieces(text: str) -> list[str]:
    """The text cut at single spaces between other characters, which no word crosses; later pieces keep the space."""
    plain = not _DOUBLE_SPACE(text) and not text[0].isspace() and not text[-1].isspace()
    first, *rest = text.split(" ") if plain else _LONE_SPACE.split(text)
    return [first, *map(" ".__add__, rest)]


def _words_of(piece: str) -> list[str]:
    return [piece] if piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece.isalpha()) else _find_words(piece)


class RecentValues(dict[str, bytes]):
    """Values of recently used keys. When it is full, unused keys go; those in use come back from the generation before."""

    def __init__(self, most: int):
        self.most = most
        self.older: dict[str, bytes] = {}

    def unknown(self, keys: set[str]) -> list[str]:
        """The keys whose values must be worked out; all others are held until the next call."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        absent = [key for key in keys if key not in self]
        older = self.older
        self.update({key: older[key] for key in absent if key in older})
        return [key for key in absent if key not in older]


class BytePairCodec:
    """Encodes and decodes whole texts as a byte-level `tokenizers` file states; keeps the ids of recent words."""

    def __init__(self, tokenizer_json: str, most_words: int = 300_000):
        settings = json.loads(tokenizer_json)
        byte_of = {ord(c): b for b, c in BYTE_CHARACTERS.items()}
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.merge = Tokenizer.from_str(tokenizer_json).model.tokenize
        self.characters_of = {i: t for t, i in settings["model"]["vocab"].items() if t not in self.special}
        self.bytes_of: dict[int, bytes] = {i: content.encode() for content, i in self.special.items()}
        self.longest_tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, characters in self.characters_of.items():
            as_latin = characters.translate(byte_of)
            self.bytes_of[token] = as_latin.encode("latin-1")
            self.longest_tokens.add_word(as_latin, token)
        self.longest_tokens.make_automaton()
        self.end = self.longest_tokens.get(_END.decode("latin-1"))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda t: [t]
        self.known_pairs = np.empty(0, np.int64)
        self.compatible = np.empty(0, bool)
        self.pieces = RecentValues(most_words)  # ids as 32-bit integers
        self.words = RecentValues(most_words)

    def merged(self, characters: str) -> list[int]:
        """Exact encoding of a word written in byte characters."""
        return [token.id for token in self.merge(characters)]

    def proposed(self, words: list[bytes]) -> np.ndarray:
        """The longest tokens that match from the start of each word on, with an end token after each word."""
        joined = b"".join([word + _END for word in words]).decode("latin-1")
        return np.fromiter((token for _, token in self.longest_tokens.iter_long(joined)), np.int64)

    def _are_compatible(self, pairs: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(pairs, return_inverse=True)
        new = distinct[~np.isin(distinct, self.known_pairs, assume_unique=True)]
        if len(new):
            verdicts = []
            for pair in new.tolist():
                tokens = [t for t in (pair >> _PAIR_BITS, pair & _ALONE) if t != _ALONE]
                verdicts.append(self.merged("".join(map(self.characters_of.__getitem__, tokens))) == tokens)
            keys = np.concatenate([self.known_pairs, new])
            order = np.argsort(keys)
            self.known_pairs, self.compatible = keys[order], np.concatenate([self.compatible, verdicts])[order].astype(bool)
        return self.compatible[np.searchsorted(self.known_pairs, distinct)][place]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Exact ids of each word, as 32-bit integers: the proposal where every pair holds, exact merging for the rest."""
        if not words:
            return []
        tokens = self.proposed(words)
        ends = np.flatnonzero(tokens == self.end)
        followers = np.append(tokens[1:], self.end)
        fine = self._are_compatible(tokens << _PAIR_BITS | np.where(followers == self.end, _ALONE, followers))
        fine[ends] = True
        ids = tokens.astype(np.int32).tobytes()
        starts = np.append(0, ends[:-1] + 1)
        encoded = [ids[4 * start : 4 * end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(~fine))).tolist():
            encoded[i] = array("i", self.merged(words[i].decode("latin-1").translate(BYTE_CHARACTERS))).tobytes()
        return encoded

    def _learn(self, pieces: list[str]) -> None:
        split = list(map(_words_of, pieces))
        words = self.words.unknown({word for own in split for word in own})
        self.words.update(zip(words, self.encode_words([word.encode() for word in words]), strict=True))
        get = self.words.__getitem__
        self.pieces.update(zip(pieces, (get(own[0]) if len(own) == 1 else b"".join(map(get, own)) for own in split), strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers; none for an empty or missing one. Special tokens written in a text get their own id."""
        parts = [self.split_special(text) if text and any(s in text for s in self.special) else [text or ""] for text in texts]
        cut = [[p if p in self.special else _pieces(p) for p in own if p] for own in parts]
        seen: set[str] = set()
        for own in cut:
            for pieces in own:
                if isinstance(pieces, list):
                    seen.update(pieces)
        self._learn(self.pieces.unknown(seen))
        get = self.pieces.__getitem__
        special = {content: array("i", [i]).tobytes() for content, i in self.special.items()}
        joined = [b"".join([b"".join(map(get, x)) if isinstance(x, list) else special[x] for x in own]) for own in cut]
        return [np.frombuffer(ids, np.int32) for ids in joined]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


# The worker's codecs by file content, kept with what they have learned across tasks.
_loaded: dict[str, BytePairCodec] = {}


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode whole texts and decode the ids again: doc_id, ids, decoded.

    A missing text counts as empty and has no ids. Each row is encoded by itself, so repeated rows give repeated
    results, and a missing doc_id stays missing. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_json not in _loaded:
            _loaded[tokenizer_json] = BytePairCodec(tokenizer_json)
        codec = _loaded[tokenizer_json]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = codec.encode(part.column(1).to_pylist())
                decoded = [codec.decode(own) for own in ids]
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids)) if ids else pa.array([], pa.list_(pa.int32()))
                columns = [part.column(0), lists, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
