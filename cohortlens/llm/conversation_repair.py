"""Finding faults in conversations and repairing them with the cheapest edits.

A repaired conversation is empty, or alternates user and assistant turns, beginning with a user and ending with an
assistant, after at most one system turn. The cheapest edits are found by a Viterbi search over the role that came
last. Spark sorts the turns and marks repeated ones; a task then reads them as a stream. Its search keeps one path
for each possible last role. The paths form a tree of back pointers with reference counts: as soon as all of them
share an ancestor, the edits up to it are final and leave the tree. Texts go into a running checksum of each path
and are never held, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Role initials that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")
# What may come next, by the initial of the last role; "" is the beginning.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_NAMES = {"u": b"user", "a": b"assistant"}

# From any last role, the edits that follow another one can be imitated for at most this much more: two insertions
# to come to an assistant's turn, and one system turn that is deleted instead of kept. Dearer paths cannot win.
_CATCH_UP = 2 * INSERT_COST + DELETE_COST
# Steps between searches for a common ancestor, at least.
_STEPS = 16


class _Edit:
    """One edit in the tree of paths; `uses` counts the edits and open paths that build on it.

    `line` is what the edit adds to the repaired turns, `repaired` the checksum of all turns up to it. Both are let
    go as soon as the next edits have their own, so no text stays in the tree.
    """

    __slots__ = ("parent", "depth", "letter", "line", "repaired", "uses")

    def __init__(self, parent: _Edit | None, letter: str = "", line: bytes = b""):
        self.parent, self.letter, self.line, self.repaired, self.uses = parent, letter, line, None, 0
        self.depth = parent.depth + 1 if parent else 0
        if parent:
            parent.uses += 1

    def checksum(self) -> hashlib._Hash:
        if self.repaired is None:
            self.repaired = self.parent.checksum()
            if self.line:
                self.repaired = self.repaired.copy()
                self.repaired.update(self.line)
            self.line = b""
        return self.repaired


def _release(edit: _Edit) -> None:
    """Drop edits that no path builds on any more."""
    while edit.uses == 0 and edit.parent:
        parent, edit.parent = edit.parent, None
        parent.uses -= 1
        edit = parent


def _comes_before(a: _Edit, b: _Edit) -> bool:
    """Whether the letters of path a, from the last edit that it shares with b, are less than those of b."""
    of_a, of_b = [], []
    while a is not b:
        if a.depth >= b.depth:
            of_a.append(a.letter)
            a = a.parent
        else:
            of_b.append(b.letter)
            b = b.parent
    return of_a[::-1] < of_b[::-1]


class ConversationSearch:
    """The cheapest edits of one conversation, whose turns are added one by one.

    Of equally cheap edits, those whose letters come first in ASCII order are taken. Where neighbouring turns of one
    role go on without end, two ways to repair them can stay open all along; then the tree holds one edit a turn for
    each.
    """

    def __init__(self) -> None:
        self.root = _Edit(None)
        self.root.repaired = hashlib.sha256()
        self.root.uses = 1
        self.paths: dict[str, tuple[int, _Edit]] = {"": (0, self.root)}
        self.letters: list[str] = []
        self.until_search = _STEPS

    @staticmethod
    def _offer(paths: dict[str, tuple[int, _Edit]], last: str, cost: int, edit: _Edit) -> None:
        known = paths.get(last)
        if known and (known[0] < cost or (known[0] == cost and not _comes_before(edit, known[1]))):
            _release(edit)
            return
        edit.uses += 1
        paths[last] = cost, edit
        if known:
            known[1].uses -= 1
            _release(known[1])

    def _insert(self) -> None:
        """Let every path continue with inserted turns: a user's, and then an assistant's."""
        for role in "ua":
            for last, (cost, edit) in list(self.paths.items()):
                if role in _NEXT[last]:
                    self._offer(self.paths, role, cost + INSERT_COST, _Edit(edit, INSERT, _line(last, _NAMES[role], b"")))

    def add(self, role: bytes, text: bytes, *, unusable: bool, truncated: bool) -> None:
        """Add the next turn; an unusable one must be deleted."""
        self._insert()
        initial, extra = role[:1].decode("latin-1"), TRUNCATED_COST * truncated
        before, self.paths = self.paths, {}
        for last, (cost, edit) in before.items():
            self._offer(self.paths, last, cost + DELETE_COST, _Edit(edit, DELETE))
            if unusable:
                continue
            for after in _NEXT[last]:
                if after == initial:
                    self._offer(self.paths, after, cost + extra, _Edit(edit, KEEP, _line(last, role, text)))
                elif after in _NAMES:
                    self._offer(self.paths, after, cost + REROLE_COST + extra, _Edit(edit, REROLE, _line(last, _NAMES[after], text)))
        best = min(cost for cost, _ in self.paths.values())
        dropped = [self.paths.pop(last)[1] for last, (cost, _) in list(self.paths.items()) if cost > best + _CATCH_UP]
        for _, edit in self.paths.values():
            edit.checksum()
        for _, edit in before.values():
            edit.repaired = None
        for edit in [*dropped, *(edit for _, edit in before.values())]:
            edit.uses -= 1
            _release(edit)
        self.until_search -= 1
        if not self.until_search:
            self.until_search = max(_STEPS, self._finish_shared(next(iter(self.paths.values()))[1]))

    def _finish_shared(self, edit: _Edit) -> int:
        """Finish the edits that all paths share, seen from the end of one; returns how many stay open on it."""
        steps = []
        while edit is not self.root:
            steps.append(edit)
            edit = edit.parent
        while steps and self.root.uses == 1:
            self.root = steps.pop()
            self.root.parent = None
            self.letters.append(self.root.letter)
        return len(steps)

    def result(self) -> tuple[int, str, str]:
        """Cost, letters of all edits, and the checksum of the repaired turns (`role:text`, joined by line feeds)."""
        self._insert()
        ends: dict[str, tuple[int, _Edit]] = {}
        for last in _ENDS:
            if last in self.paths:
                self._offer(ends, "end", *self.paths[last])
        cost, end = ends["end"]
        letters, edit = [], end
        while edit is not self.root:
            letters.append(edit.letter)
            edit = edit.parent
        return cost, "".join(self.letters + letters[::-1]), end.checksum().hexdigest()


def _line(last: str, role: bytes, text: bytes) -> bytes:
    """A repaired turn as it is added after a turn of role `last`."""
    return (b"\n" if last else b"") + role + b":" + text


class _Conversation:
    """Counts of faults, and the search for the cheapest edits, over the sorted turns of one conversation."""

    def __init__(self, key: object):
        self.key = key
        self.search = ConversationSearch()
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = ""

    def add(self, turn: int | None, role: bytes, text: bytes, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        written = text.rstrip()
        blank = not written
        duplicate = repeated and not blank
        truncated = not blank and not duplicate and written[-1:] not in (b".", b"!", b"?")
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        initial = role[:1].decode("latin-1")
        self.illegal += bool(self.initial) and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial or " "
        self.search.add(role, text, unusable=blank or duplicate, truncated=truncated)

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.search.result())


_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def repair_conversations(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Count the faults of each conversation and find the cheapest edits that repair it.

    conversations has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, missing
    numbers first, and by role and text where numbers are equal. A turn's first fault counts: blank (nothing but white
    space), duplicate (role and text of an earlier turn), truncated (does not end in `.`, `!` or `?`).

    Edits and their costs: K keep 0, R change the role to user or assistant 2, D delete 3 (required for blank and
    duplicate turns), I insert an empty turn of user or assistant 2; a truncated turn that stays adds 1.

    Returns one row per conversation: conv_id; gaps (missing numbers between the first turn and the last), blank,
    duplicate, truncated, illegal (neighbouring turns whose roles may not follow each other), cost; audit, the letters
    of the edits in order; repaired_sha256, of the repaired turns as `role:text` lines. Of equally cheap edits the
    audit that is least in ASCII order is taken.

    A missing role or text counts as one space, a missing conv_id as a conversation of its own. Conversations that only
    occur in conversation_ids (one column) have no turns: zeros, an empty audit and the checksum of an empty text.
    Without conversations the result is empty.

    The texts of one conversation pass through one task in order, since their checksum needs it; the task holds none.
    """
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    ordered = (
        rows.withColumn("copy", F.row_number().over(same))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .select("conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"), (F.col("copy") > 1).alias("repeated"))
    )
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = "conv_id {}, {}, audit string, repaired_sha256 string".format(kind, _COUNTS)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(done: list[tuple]) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            names = ["conv_id", *(c.split()[0] for c in _COUNTS.split(", ")), "audit", "repaired_sha256"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        current, done, id_type = None, [], None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or key != current.key:
                    if current:
                        done.append(current.row())
                    current = _Conversation(key)
                current.add(*turn)
            if len(done) >= 1000:
                yield table(done)
                done = []
        if current:
            yield table([*done, current.row()])

    repaired = ordered.mapInArrow(repair, schema)
    if conversation_ids is None:
        return repaired
    key = conversation_ids.columns[0]
    every = conversation_ids.select(F.col(key).cast(kind).alias("every_id")).distinct()
    names = [c.split()[0] for c in _COUNTS.split(", ")]
    return every.join(repaired, F.col("every_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every_id").alias("conv_id"),
        *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
