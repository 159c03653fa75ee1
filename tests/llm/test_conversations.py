"""Conversation repair against a search over whole edit sequences. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from adgrain.llm import conversations as V

SPACE = " \t\n\r\x0b\f"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        bare = text.rstrip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def least(turns: list[tuple[str, str]], faulty: list[str]) -> tuple[int, str, tuple]:
    """Cost, initials and repaired turns, keeping the best way for each pair of last roles."""
    ways = {"": (0, "", ())}

    def inserted(ways: dict) -> dict:
        for _ in range(3):
            for roles, (cost, edits, kept) in list(ways.items()):
                for role in ("user", "assistant"):
                    put(ways, roles + role[0], (cost + 3, edits + "I", (*kept, f"{role}:")))
        return ways

    def put(ways: dict, roles: str, way: tuple) -> None:
        if re.fullmatch(r"s?(ua)*u?", roles):
            roles = roles if len(roles) < 2 else "ua"[: 2 - (roles[-1] == "u")] if roles[-1] != "s" else roles
            ways[roles] = min(ways.get(roles, way), way)

    for (role, text), fault in zip(turns, faulty, strict=True):
        new: dict = {}
        for roles, (cost, edits, kept) in inserted(ways).items():
            put(new, roles, (cost + 4, edits + "D", kept))
            if fault in ("", "truncated"):
                cost += 3 * (fault == "truncated")
                put(new, roles + (role[:1] or "-"), (cost, edits + "K", (*kept, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    put(new, roles + other[0], (cost + 3, edits + "R", (*kept, f"{other}:{text}")))
        ways = new
    return min(way for roles, way in inserted(ways).items() if re.fullmatch("(s?(ua)+)?", roles))


def invented(pick: random.Random, count: int) -> list[tuple[str, str]]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(pick.choice(roles), pick.choice(["Yes.", "No!", "and then", " ", f"{k}?", f"{k} or"])) for k in range(count)]


def test_edits_of_short_conversations_equal_an_exhaustive_search():
    def cost(edits: tuple[str, ...], kinds: bytes) -> tuple | None:
        roles, total = "", 0
        for edit, kind in zip(edits, [*kinds, None], strict=True):
            for letter in edit:
                if letter in "UA":
                    total, roles = total + 3, roles + letter.lower()
                elif letter == "D":
                    total += 4
                elif kind >= 8:
                    return None
                else:
                    total += 3 * (kind // 4) + 3 * (letter != "K")
                    roles += "sua-"[kind % 4] if letter == "K" else letter
        good = re.fullmatch("(s?(ua)+)?", roles)
        return (total, re.sub("[UA]", "I", re.sub("[ua]", "R", "".join(edits)))) if good else None

    inserts = ["", "U", "A", "UA", "AU"]
    one = [i + e for i in inserts for e in "KuaD"]
    for kinds in [*product(range(12), repeat=1), *random.Random(3).sample(list(product(range(12), repeat=2)), 30)]:
        kinds = bytes(kinds)
        ways = (cost(edits, kinds) for edits in product(*[one] * len(kinds), inserts))
        want = min(way for way in ways if way)
        total, states = V.crossings([list(V.summary(kinds))])
        assert (total, "".join(V.edited(kinds, *states, True)[0])) == want, kinds


@pytest.mark.parametrize("bits", [V.BLOCK_BITS, 1])
def test_repair_equals_a_search_over_whole_sequences(spark, monkeypatch, bits):
    monkeypatch.setattr(V, "BLOCK_BITS", bits)
    pick = random.Random(7)
    talks = {k: invented(pick, pick.choice([1, 2, 3, 5, 8, 30])) for k in range(60)}
    rows = [(k, n + 2 * (n > 3), role, text, "x") for k, turns in talks.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string").repartition(5)
    found = {r.conv_id: r for r in V.repair_digests(frame).collect()}
    assert found.keys() == talks.keys()
    for k, turns in talks.items():
        faulty, r = faults(turns), found[k]
        cost, audit, kept = least(turns, faulty)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faulty.count, ("blank", "duplicate", "truncated")))
        initials = "".join(role[:1] or "-" for role, _ in turns)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert r.gaps == 2 * (len(turns) > 4)


def test_nulls_repeats_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [
        (1, None, None, "Who?"),
        (1, 0, "user", None),
        (1, 5, "assistant", "Me."),
        (1, 5, "assistant", "Me."),
        (None, 1, "user", "Hello."),
        (None, 2, "assistant", "Hello."),
        (2, None, "user", ""),
    ]
    repair = V.repair_conversations(spark.createDataFrame(rows, schema))
    found = {r.conv_id: tuple(r)[1:] for r in repair.reports.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost
    assert found == {1: (4, 1, 1, 0, 2, 11), None: (0, 0, 0, 0, 0, 0), 2: (0, 1, 0, 0, 0, 4)}
    edits = repair.edits.where("conv_id = 1").orderBy("place", "step").select("turn", "edit", "role", "text", "fault").collect()
    assert [tuple(r) for r in edits] == [
        (None, "R", "user", "Who?", ""),
        (0, "D", "user", " ", "blank"),
        (5, "K", "assistant", "Me.", ""),
        (5, "D", "assistant", "Me.", "duplicate"),
    ]
    assert repair.edits.where(F.col("conv_id").isNull()).count() == 2
    assert V.repair_digests(spark.createDataFrame([], schema)).count() == 0
