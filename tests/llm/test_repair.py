"""Conversation repair finds the cheapest audit of all, however a conversation is cut into blocks. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm import repair

PATTERN = re.compile(r"(s?(ua)+)?")


def cheapest(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best of all edits, by trying each."""
    best = (2 * len(initials), "D" * len(initials))

    def go(turn: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if turn == len(initials) and PATTERN.fullmatch(roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(turn, roles + role, cost + 5, audit + "I", inserted + 1)
        if turn < len(initials):
            extra = 5 * (faults[turn] == "t")
            go(turn + 1, roles, cost + 2, audit + "D", 0)
            if faults[turn] not in "bd":
                go(turn + 1, roles + initials[turn], cost + extra, audit + "K", 0)
                for role in "ua":
                    go(turn + 1, roles + role, cost + 1 + extra, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_audits_match_trying_all():
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randrange(1, 6)
        initials = "".join(rng.choice("suuaa ") for _ in range(n))
        faults = "".join(rng.choice("bdttt    ") for _ in range(n))
        cut = rng.randrange(n)
        parts = [(initials[a:b], faults[a:b]) for a, b in ((0, cut), (cut, n)) if b > a]
        ways = [{enter: repair.cheapest_audits(i, f, enter) for enter in repair.FOLLOWS} for i, f in parts]
        cost, steps = repair.joined(ways)
        assert (cost, "".join(audit for _, audit in steps)) == cheapest(initials, faults)


def test_audits_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(repair, "_PRIME", 1009)
    rng, audits, made = random.Random(2), repair.Audits(), {}
    for text in {"".join(rng.choices("DIKR", k=rng.randrange(1, 9))) for _ in range(100)}:
        node = 0
        for letter in text:
            node = audits.extended(node, letter)
        made[text] = node
    assert all(audits.text(node) == text for text, node in made.items())
    assert all(audits.before(made[a], made[b]) == (a < b) for a in made for b in made)


def test_blocks_do_not_matter(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Hi.", "So", "", "Yes!"]) + str(t // 9) + rng.choice([".", ""])) for c in range(3) for t in range(40)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, parts = repair.repair(frame), repair.repair(frame, block_turns=7)
    for a, b in zip(whole, parts):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hi.", 0), (1, 1, "assistant", "Yes.", 0),
        (2, None, None, None, 0), (2, 5, "user", "Hi.", 0), (2, 5, "user", "Hi.", 0), (2, 8, "user", "Go on", 0),
        (None, 0, "assistant", "So.", 0), (None, None, "user", "So?", 0),
    ]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, row int")
    ids = spark.createDataFrame([(1,), (2,), (None,), (9,)], "conv_id int")
    got = {r.conv_id: r for r in repair.repair_digests(frame, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes."))
    assert tuple(got[2])[1:] == (2, 1, 1, 1, 3, 8, "DDDD", digest(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:So?\nassistant:So."))
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    report, repaired = repair.repair(frame.limit(0))
    assert report.count() == repaired.count() == 0
