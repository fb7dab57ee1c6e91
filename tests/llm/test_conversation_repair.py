"""Conversation repair against trying every combination of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from salestar.llm import conversation_repair
from salestar.llm.conversation_repair import Edit, Repair, audit_conversations, comes_first, repaired_turns

ROLES = ["system", "user", "assistant", " "]
TEXTS = ["Fine.", "Well!", "cut off", " ", "Why?"]
SCHEMA = "conv_id long, turn long, role string, text string, note string"
INSERTS = [(), (("I", "user"),), (("I", "assistant"),), (("I", "user"), ("I", "assistant")), (("I", "assistant"), ("I", "user"))]


def every_repair(rows):
    """(cost, audit, lines) of each way to edit the rows with up to two inserted turns per place."""
    seen, choices = set(), []
    for role, text in rows:
        options = [(2, "D", None)]
        if text.strip() and (role, text) not in seen:
            cut = 0 if text.rstrip()[-1] in ".!?" else 5
            options += [(cut, "K", (role, text)), (cut + 1, "R", ("user", text)), (cut + 1, "R", ("assistant", text))]
        seen.add((role, text))
        choices.append(options)
    for edits in itertools.product(*choices):
        for inserts in itertools.product(INSERTS, repeat=len(rows) + 1):
            steps = [(5, i, (role, "")) for i, role in inserts[0]]
            for edit, more in zip(edits, inserts[1:]):
                steps += [edit, *((5, i, (role, "")) for i, role in more)]
            lines = [line for *_, line in steps if line]
            if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in lines)):
                yield sum(s[0] for s in steps), "".join(s[1] for s in steps), "\n".join(f"{r}:{t}" for r, t in lines)


def repaired(rows):
    repair, seen = Repair(), set()
    for n, row in enumerate(rows):
        repair.add(n, *row, row in seen)
        seen.add(row)
    counts, audit, digest = repair.result()
    return counts["cost"], audit, digest


def test_cheapest_first_audit_of_all(monkeypatch):
    rng = random.Random(5)
    for prime in (conversation_repair.HASH_PRIME, 1, 2):  # with 1 and 2, hashes collide all the time
        monkeypatch.setattr(conversation_repair, "HASH_PRIME", prime)
        for _ in range(60):
            rows = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(4))]
            cost, audit, lines = min(every_repair(rows))
            assert repaired(rows) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest()), rows


@pytest.mark.parametrize("prime", [conversation_repair.HASH_PRIME, 1])
def test_long_audits_compare_as_their_texts(monkeypatch, prime):
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", prime)
    rng = random.Random(1)
    shared = Edit()
    for _ in range(1000):
        shared = Edit(shared, rng.choice("DIKR"))
    ends = []
    for _ in range(12):
        node = shared.first(rng.choice([0, 1, 500, 1000]))
        for n in range(rng.randrange(70)):
            node = Edit(node, "K" if n else "DIKR"[len(ends) % 4])
        ends.append(node)
    for a, b in itertools.permutations(ends, 2):
        assert comes_first(a, b) == (a.text() < b.text())


def test_conversations_with_odd_rows(spark):
    rng = random.Random(2)
    rows = [(c, rng.choice([None, 0, 1, 2, 5]), rng.choice([*ROLES, None]), rng.choice([*TEXTS, None, "", "x" * 5000]), "n") for c in (1, 2, 3, None) for _ in range(9)]
    rows += [(9, t, ("user", "assistant")[t % 2], f"Turn {t}.", "n") for t in range(400) if t != 77]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(turns)
    got = {r["conv_id"]: r for r in audits.collect()}
    assert set(got) == {1, 2, 3, 9, None}
    assert (got[9]["gaps"], got[9]["illegal"], got[9]["cost"]) == (1, 1, 2)
    for c in (1, 2, 3, None):
        own = sorted(((-1 if t is None else t), r or " ", " " if x is None else x) for i, t, r, x, _ in rows if i == c)
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == repaired([(r, x) for _, r, x in own])
        known = {t for t, *_ in own if t >= 0}
        assert got[c]["gaps"] == max(known) - min(known) + 1 - len(known)
    lines = {}
    for r in repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c, r in got.items():
        assert hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() == r["repaired_sha256"]


def test_no_turns(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
