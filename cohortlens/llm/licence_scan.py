"""Licence scan: matching statistics of documents against a suffix automaton of licence notices.

The automaton recognises every run of words of every template. A document is streamed through it word by word; the
automaton's state always stands for the longest run ending there that some template contains. Where a run cannot
grow it is a match, known with its template and place. Matches that follow each other in both the document and the
template are chained into a span, and a template counts as found when a span covers enough of its words. Some licences
differ in a word or two only: a span must cover all such words of its template, and may neither skip one that belongs to
other licences nor break off at it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.licence_templates import TELLING_WORDS, TEMPLATES

# Phrases that mark a licence wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Shortest run of words that counts as a match.
SHORTEST_MATCH = 4
# Most words skipped between two matches of one span, in the document and in the template.
WIDEST_GAP = 12
# Share of a template's words that a span must cover.
LEAST_COVERED = 0.6

_is_word = lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
_lower = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Lower-cases A-Z and turns every byte outside words into a space.
_WORD_BYTES = bytes(b if _is_word(b) else 0x20 for b in _lower)


def words_of(text: str | None) -> list[bytes]:
    """Words in UTF-8: runs of letters a-z (lower-cased), digits and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """Generalised suffix automaton over the words of the templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.labels = [label for label, _ in templates]
        words = [words_of(text) for _, text in templates]
        telling = frozenset(words_of(TELLING_WORDS))
        self.lengths = [len(w) for w in words]
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # template and index of the last word, for each occurrence
        for template, own in enumerate(words):
            last = 0
            for at, word in enumerate(own):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                self.ends[last].add((template, at))
        self.templates = [[self.vocabulary[word] for word in own] for own in words]
        self.required = [frozenset(self.vocabulary[word] for word in telling.intersection(own)) for own in words]
        # Numbers also count the items of lists, so only letters speak for another licence.
        named = {word for word in telling.intersection(self.vocabulary) if not word.isdigit()}
        self.foreign = [frozenset(self.vocabulary[word] for word in named.difference(own)) for own in words]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the run that ends `state` with word, split off if its class also holds longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics that cannot grow: end index, length and state of each run of SHORTEST_MATCH or more."""
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.next[state] and length >= SHORTEST_MATCH:
                yield at - 1, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
        if length >= SHORTEST_MATCH:
            yield len(words) - 1, length, state

    def covered(self, words: np.ndarray) -> dict[int, float]:
        """Largest share of each template that one span of the document covers; words holds 0 for unknown words."""
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        known = np.flatnonzero(np.diff(np.concatenate([[0], (words > 0).astype(np.int8), [0]])))
        starts, ends = known[::2], known[1::2]
        long = ends - starts >= SHORTEST_MATCH  # shorter runs of known words hold no match
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            for at, length, state in self.matches(words[start:end].tolist()):
                for template, place in self.ends[state]:
                    found[template].append((start + at - length + 1, place - length + 1, length))
        return {template: self._longest_chain(template, own, words) / self.lengths[template] for template, own in found.items()}

    def _longest_chain(self, template: int, matches: list[tuple[int, int, int]], words: np.ndarray) -> int:
        """Most template words covered by matches that follow each other closely in document and template.

        Only chains with all words that the template requires count, and none passes a word of another licence.
        """
        own, required, foreign = self.templates[template], self.required[template], self.foreign[template]
        is_foreign = lambda start, end: not foreign.isdisjoint(words[start:end].tolist())
        best, recent = 0, []
        for start, place, length in sorted(matches):
            end, place_end = start + length, place + length
            if place and start and is_foreign(start - 1, start):
                continue
            recent = [x for x in recent if start - x[0] <= WIDEST_GAP]
            before = [
                (len(told), c - max(0, p - place), told)
                for e, p, c, told in recent
                if e <= end and -length < place - p <= WIDEST_GAP and not is_foreign(e, start)
            ]
            _, covered, told = max(before, key=lambda x: x[:2], default=(0, 0, frozenset()))
            covered, told = covered + length, told | required.intersection(own[place:place_end])
            recent.append((end, place_end, covered, told))
            if told == required and not (place_end < len(own) and is_foreign(end, end + 1)):
                best = max(best, covered)
        return best


SCANNED = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licences(documents: DataFrame) -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per input row: doc_id, n_words, n_base (places where a phrase of PHRASES stands), first_word and
    last_word (smallest and largest start of such a place, in words from 0; missing without one), base_labels
    (their labels), labels (with those of the templates found), score (largest share of a phrase or template covered
    by one span that holds the words telling its licence from others, 0 to 1). Labels are distinct, sorted and joined by commas; empty without any. A missing or empty text has
    no words. Rows are scanned one by one, so repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton()
        phrases = []
        for phrase, label in PHRASES.items():
            ids = [automaton.vocabulary.setdefault(w, len(automaton.vocabulary) + 1) for w in words_of(phrase)]
            phrases.append((ids, label))
        number = automaton.vocabulary.get
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                ids = np.fromiter(map(number, words, repeat(0)), np.int32, len(words))
                places, base = [], set()
                for phrase, label in phrases:
                    at = np.flatnonzero(ids == phrase[0])
                    for k, word in enumerate(phrase[1:], 1):
                        at = at[at + k < len(ids)]
                        at = at[ids[at + k] == word]
                    places += at.tolist()
                    base |= {label} if len(at) else set()
                covered = automaton.covered(ids)
                labels = base | {automaton.labels[t] for t, share in covered.items() if share >= LEAST_COVERED}
                ends = (min(places), max(places)) if places else (None, None)
                score = 1.0 if places else min(1.0, max(covered.values(), default=0.0))
                rows.append((len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            arrays = [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in SCANNED.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCANNED)
