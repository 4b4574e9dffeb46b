"""Repair of conversations against a search through all edits, on turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from cohortlens.llm.conversation_repair import ConversationSearch, repair_conversations

GRAMMAR = re.compile("(s?(ua)+)?")
LEGAL = {"su", "ua", "au"}
NAMES = {"u": "user", "a": "assistant"}
EMPTY = hashlib.sha256(b"").hexdigest()


def faults(turns):
    """Sorted (turn, role, text) rows with the first fault of each."""
    seen, out = set(), []
    for turn, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
        written = text.strip(" \t\n\v\f\r")
        fault = "blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def every_repair(rows):
    """The least (cost, audit) with its repaired turns, of all edits with up to two insertions in a place."""
    places = ["", "u", "a", "ua", "au"]
    choices = [[("D", "")] if f in ("blank", "duplicate") else [("D", ""), ("K", r[:1]), ("R", "u"), ("R", "a")] for r, _, f in rows]
    best = None
    for inserted in product(places, repeat=len(rows) + 1):
        for chosen in product(*choices):
            roles = inserted[0] + "".join(c[1] + i for c, i in zip(chosen, inserted[1:], strict=True))
            if not GRAMMAR.fullmatch(roles):
                continue
            audit = "I" * len(inserted[0]) + "".join(c[0] + "I" * len(i) for c, i in zip(chosen, inserted[1:], strict=True))
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[x] for x in audit)
            cost += sum(c[0] != "D" and r[2] == "truncated" for c, r in zip(chosen, rows, strict=True))
            if best is None or (cost, audit) < best[:2]:
                turns = ["{}:".format(NAMES[i]) for i in inserted[0]]
                for (letter, role), (old, text, _), more in zip(chosen, rows, inserted[1:], strict=True):
                    turns += [] if letter == "D" else ["{}:{}".format(old if letter == "K" else NAMES[role], text)]
                    turns += ["{}:".format(NAMES[i]) for i in more]
                best = cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest()
    return best


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(4)
    rows = [(number, rng.choice([None, 0, 1, 2, 5]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No", " \n", "", None, "Why?"]))
            for number in range(90) for _ in range(rng.randint(1, 3))]
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hi!")]
    conversations = defaultdict(list)
    for key, turn, role, text in rows:
        conversations[key].append((turn, role or " ", text or (" " if text is None else "")))
    want = {}
    for key, turns in conversations.items():
        found = faults(turns)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        kinds = [f for _, _, f in found]
        illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(found, found[1:], strict=False))
        want[key] = (key, gaps, *map(kinds.count, ("blank", "duplicate", "truncated")), illegal, *every_repair(found))
    want[1000] = (1000, 0, 0, 0, 0, 0, 0, "", EMPTY)
    # Two more columns whose names the operator uses inside.
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, copy int, repeated string").repartition(4)
    ids = spark.createDataFrame([(k,) for k in want], "conv_id long")
    assert {r.conv_id: tuple(r) for r in repair_conversations(frame, ids).collect()} == want
    assert repair_conversations(frame).count() == len(want) - 1
    assert repair_conversations(frame.limit(0)).count() == 0


def plain_repair(rows):
    """Least (cost, audit) of a long conversation, with the whole audit kept for each last role."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def put(paths, role, path):
        paths[role] = min(paths.get(role, path), path)

    def inserted(paths):
        for role in "ua":
            for last, (cost, audit) in list(paths.items()):
                if role in after[last]:
                    put(paths, role, (cost + 2, audit + "I"))
        return paths

    paths = {"": (0, "")}
    for initial, unusable, truncated in rows:
        before, paths = inserted(paths), {}
        for last, (cost, audit) in before.items():
            put(paths, last, (cost + 3, audit + "D"))
            for role in after[last] if not unusable else "":
                if role == initial:
                    put(paths, role, (cost + truncated, audit + "K"))
                elif role != "s":
                    put(paths, role, (cost + 2 + truncated, audit + "R"))
    paths = inserted(paths)
    return min(paths[r] for r in ("", "a") if r in paths)


def test_long_conversations_keep_few_open_edits():
    rng = random.Random(5)
    for roles in ("ua", "uas", "u", "s", "uuuaaat"):
        rows = [(rng.choice(roles), rng.random() < 0.1, rng.random() < 0.2) for _ in range(3000)]
        search, most = ConversationSearch(), 0
        for role, unusable, truncated in rows:
            search.add(role.encode(), b"text", unusable=unusable, truncated=truncated and not unusable)
            most = max(most, max(edit.depth for _, edit in search.paths.values()) - search.root.depth)
        cost, audit, _ = search.result()
        assert (cost, audit) == plain_repair([(r, u, t and not u) for r, u, t in rows])
        # Turns of one role only leave two ways open to the end.
        assert most < 200 or roles == "u", (roles, most)


def test_a_very_long_text_passes_unchanged(spark):
    text = "word " * 400_000 + "end."
    got = repair_conversations(spark.createDataFrame([(1, 0, "user", text)], "conv_id int, turn int, role string, text string")).first()
    assert (got.cost, got.audit) == (2, "KI")
    assert got.repaired_sha256 == hashlib.sha256("user:{}\nassistant:".format(text).encode()).hexdigest()
