"""Repairs the turn structure of conversations at the least cost, by Hirschberg's divide and conquer.

A well-formed conversation may begin with a system turn, followed by pairs of
a user and an assistant turn. Reading it takes four states. Turns are kept,
given another role, deleted or inserted; of the cheapest ways, the one whose
initials come first in ASCII is taken.

Costs of the four states are computed forward over the first half of a
conversation and backward over the second half. They meet at the state with
the least sum, ties going to the one that the least initials lead to, and each
half is solved alike. Only a few vectors are held at a time. Long
conversations are cut into blocks: each block is summarised as costs from
state to state, the summaries tell where the blocks' borders are crossed, and
every block is then solved by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.ordering import in_order
from adgrain.sources.shared import staged

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
#: Nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The state that a turn leads to, by state and the initial of its role.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua"
#: First fault of a turn, as a number; a turn's kind is this times 4 plus its initial's place in INITIALS (3: other).
FAULTS = ["", "truncated", "blank", "duplicate"]
#: Places in the order of turns that share a block, as a power of two.
BLOCK_BITS = 13
#: More than any cost.
FAR = 10**15


def _inserted(state: int, count: int) -> int:
    for _ in range(count):
        state = NEXT.get((state, "u")) or NEXT[state, "a"]
    return state


@lru_cache(maxsize=None)
def moves(kind: int, state: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of one turn from ``state`` to each state it can lead to: (cost, initials)."""
    fault, initial = divmod(kind, 4)
    found: dict[int, tuple[int, str]] = {}
    for count in range(3):
        at, cost, edits = _inserted(state, count), INSERT_COST * count, "I" * count
        ways = [(at, cost + DELETE_COST, edits + "D")]
        if fault < 2:
            cost += TRUNCATED_COST * fault
            ways.append((_inserted(at, 1), cost + REROLE_COST, edits + "R"))
            if kept := NEXT.get((at, (INITIALS + "-")[initial])):
                ways.append((kept, cost + KEEP_COST, edits + "K"))
        for to, *way in ways:
            found[to] = min(found.get(to, (FAR, "")), tuple(way))
    return found


def ending(state: int) -> tuple[int, str]:
    """Cost and initials of the turns to insert after the last one."""
    count = next(n for n in range(3) if _inserted(state, n) in FINAL)
    return INSERT_COST * count, "I" * count


#: Per state its cost and the rank of the least initials that lead there.
Costs = tuple[tuple[int, int], ...]


def start(state: int) -> Costs:
    return tuple((0 if s == state else FAR, s) for s in STATES)


def _lowered(costs: list[tuple[int, int]]) -> tuple[int, Costs]:
    least = min(c for c, _ in costs)
    return least, tuple((min(c - least, FAR), r) for c, r in costs)


@lru_cache(maxsize=100_000)
def forward(costs: Costs, kind: int) -> tuple[int, Costs]:
    """The costs after one more turn, less their minimum, and that minimum."""
    ways: list[tuple[int, int, str]] = [(FAR, 4 + s, "") for s in STATES]
    for state, (cost, rank) in enumerate(costs):
        if cost < FAR:
            for to, (more, edits) in moves(kind, state).items():
                ways[to] = min(ways[to], (cost + more, rank, edits))
    # No way's initials begin with another's, so the ways before this turn decide first.
    ranks = sorted(STATES, key=lambda s: ways[s][1:])
    return _lowered([(ways[s][0], ranks.index(s)) for s in STATES])


@lru_cache(maxsize=100_000)
def backward(costs: Costs, kind: int) -> tuple[int, Costs]:
    """The costs from each state on if one more turn stands in front."""
    return _lowered([(min(more + costs[to][0] for to, (more, _) in moves(kind, s).items()), 0) for s in STATES])


def over(turns: bytes, costs: Costs, step=forward) -> tuple[int, Costs]:
    """Costs after all ``turns`` (one kind each), as a common part and what each state adds."""
    total = 0
    for kind in turns if step is forward else reversed(turns):
        more, costs = step(costs, kind)
        total += more
    return total, costs


@lru_cache(maxsize=100_000)
def edits_between(turns: bytes, first: int, last: int) -> tuple[str, ...]:
    """The initials of each turn's cheapest edits on the way from one state to another."""
    found, todo = [], [(0, len(turns), first, last)]
    while todo:
        begin, end, first, last = todo.pop()
        if end - begin == 1:
            found.append(moves(turns[begin], first)[last][1])
            continue
        middle = (begin + end) // 2
        before = over(turns[begin:middle], start(first))[1]
        after = over(turns[middle:end], start(last), backward)[1]
        cross = min(STATES, key=lambda s: (before[s][0] + after[s][0], before[s][1]))
        todo += [(middle, end, cross, last), (begin, middle, first, cross)]
    return tuple(found)


@lru_cache(maxsize=100_000)
def edited(turns: bytes, first: int, last: int, closed: bool) -> tuple[list[str], list[str]]:
    """Per turn the initials of its edits, and for each of them the new turn's role: u, a, = (its own) or - (none).

    ``closed`` adds the turns to insert at the end of the conversation.
    """
    edits, roles, state = list(edits_between(turns, first, last)), [], first
    if closed:
        edits[-1] += ending(last)[1]
    for kind, letters in zip(turns, edits, strict=True):
        found = ""
        for letter in letters:
            if letter == "K":
                state, found = NEXT[state, INITIALS[kind % 4]], found + "="
            elif letter == "D":
                found += "-"
            else:
                found += "u" if (state, "u") in NEXT else "a"
                state = _inserted(state, 1)
        roles.append(found)
    return edits, roles


#: Neighbours in order: system-user, user-assistant and assistant-user, as four times the first one's place plus the second's.
IN_ORDER = (1, 6, 9)


@lru_cache(maxsize=100_000)
def summary(turns: bytes) -> tuple[int, ...]:
    """What a conversation needs to know of a block.

    The cost and the rank of the initials from each state to each state, how
    often each fault occurs, how many neighbours are out of order, and the
    first and the last kind.
    """
    found: list[int] = []
    for state in STATES:
        total, costs = over(turns, start(state))
        found += [x for cost, rank in costs for x in (total + cost, rank)]
    kinds = np.frombuffer(turns, np.uint8).astype(int)
    faults = np.bincount(kinds // 4, minlength=4)[1:].tolist()
    broken = ~np.isin(kinds[:-1] % 4 * 4 + kinds[1:] % 4, IN_ORDER)
    return *found, *faults, int(broken.sum()), turns[0], turns[-1]


def _summaries(kinds: pd.Series) -> pd.Series:
    return pd.Series([list(summary(np.asarray(k, np.uint8).tobytes())) for k in kinds])


def crossings(blocks: list[list[int]]) -> tuple[int, list[int]]:
    """The least cost of a conversation, and the state between its blocks, from the first one's start to the last one's end."""
    costs, chosen = start(0), []
    for block in blocks:
        by_state = np.reshape(block[:32], (4, 4, 2)).tolist()
        ways = [min((costs[p][0] + by_state[p][s][0], costs[p][1], by_state[p][s][1], p) for p in STATES) for s in STATES]
        ranks = sorted(STATES, key=lambda s: ways[s][1:3])
        costs = tuple((ways[s][0], ranks.index(s)) for s in STATES)
        chosen.append([w[3] for w in ways])
    last = min(STATES, key=lambda s: (costs[s][0] + ending(s)[0], costs[s][1]))
    path = [last]
    for before in reversed(chosen):
        path.append(before[path[-1]])
    return costs[last][0] + ending(last)[0], path[::-1]


def _joined(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for blocks in conversations:
        blocks = [list(b) for b in blocks]
        cost, states = crossings(blocks)
        *faults, broken = np.sum([b[32:36] for b in blocks], axis=0).tolist()
        broken += sum(a[37] % 4 * 4 + b[36] % 4 not in IN_ORDER for a, b in zip(blocks, blocks[1:], strict=False))
        rows.append((*faults, broken, cost, states))
    return pd.DataFrame(rows, columns=["truncated", "blank", "duplicate", "illegal", "cost", "states"])


def _edited(kinds: pd.Series, first: pd.Series, last: pd.Series, closed: pd.Series) -> pd.DataFrame:
    turns = (np.asarray(k, np.uint8).tobytes() for k in kinds)
    rows = [edited(*block) for block in zip(turns, first.tolist(), last.tolist(), closed.tolist(), strict=True)]
    return pd.DataFrame(rows, columns=["edits", "roles"])


def _ordered(conversations: DataFrame) -> DataFrame:
    """The turns in order, each with its kind but for duplicates, and a key that equal turns of a conversation share."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role, text, F.monotonically_increasing_id().alias("tie"))
    bare = F.rtrim("text", F.lit(" \t\n\r\x0b\f"))
    fault = F.when(bare == "", 2).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    place = F.expr(f"instr('{INITIALS}', left(role, 1))")
    initial = F.when((F.col("role") == "") | (place == 0), 3).otherwise(place - 1)
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary"))
    turns = turns.withColumns({"kind": fault * 4 + initial, "key": F.when(bare != "", F.unhex(same))})
    # Long texts are ordered by their beginnings and hashes, so that no range border holds a whole text.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text"), "tie"]
    return in_order(turns, order).drop("tie")


def _kinds(turns: DataFrame) -> DataFrame:
    """(conv_id, place, kind), with the turns told that an earlier one equals in role and text."""
    slots = 16  # so that a turn repeated very often is joined by several tasks
    firsts = turns.where("key IS NOT NULL").groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("key", "first", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    placed = turns.select("conv_id", "place", "kind", "key", F.pmod("place", F.lit(slots)).cast("int").alias("slot"))
    again = F.when(F.expr("place > first"), F.col("kind") % 4 + 12).otherwise(F.col("kind"))
    return placed.join(firsts, ["key", "slot"], "left").select("conv_id", "place", again.alias("kind"))


class Repair(NamedTuple):
    """``edits``: the turns of all conversations and what becomes of them; ``reports``: a row for each conversation."""

    edits: DataFrame
    reports: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """The cheapest edits that give every conversation the form system?, (user, assistant)*.

    A system turn is allowed only before a pair, and a conversation may end up
    empty. Keeping a turn is free, giving it the role user or assistant costs
    3, deleting it 4 and inserting an empty turn 3. Blank turns, and turns that
    repeat the role and text of an earlier one, have to go. A truncated turn,
    one that doesn't end in ``.``, ``!`` or ``?``, costs 3 more if it stays.

    ``edits`` has (conv_id, place, step, turn, edit, role, text, fault), a row
    for each edit, in the order of place and step; ``edit`` is K, R, D or I.
    Without the rows of edit D it is the repaired conversations. ``reports``
    has (conv_id, gaps, blank, duplicate, truncated, illegal, cost): the turn
    numbers missing between the first and last one, the turns by their first
    fault, the neighbours out of order, and the cost.

    Turns are taken by ``turn``, nulls first, and where it is equal by role
    and text. A null role or text counts as one space. Rows without a conv_id
    form one conversation. An empty table gives empty tables. Other columns
    are not read.
    """
    summed_up = F.pandas_udf(_summaries, "array<long>")
    counts = "truncated long, blank long, duplicate long, illegal long, cost long, states array<int>"
    joined_up = F.pandas_udf(_joined, counts)
    solve = F.pandas_udf(_edited, "edits array<string>, roles array<string>")
    turns = _ordered(conversations)
    listed = F.sort_array(F.collect_list(F.struct("place", "kind")))
    blocks = _kinds(turns).groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(listed.alias("turns"))
    blocks = staged(blocks.select("conv_id", F.col("turns.place").alias("places"), F.col("turns.kind").alias("kinds")), "blocks")
    summed = blocks.select("conv_id", F.struct(F.col("places")[0].alias("block"), summed_up("kinds").alias("summary")).alias("s"))
    joined = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list("s")).alias("s"))
    joined = joined.select("conv_id", F.col("s.block").alias("blocks"), joined_up("s.summary").alias("r"))
    joined = staged(joined.select("conv_id", "blocks", "r.*"), "crossings")
    crossed = joined.select("states", F.size("blocks").alias("n"), F.posexplode("blocks").alias("k", "block"))
    crossed = crossed.selectExpr("block", "states[k] AS first", "states[k + 1] AS last", "k + 1 = n AS closed")
    solved = blocks.withColumn("block", F.col("places")[0]).join(crossed, "block")
    solved = solved.select("places", solve("kinds", "first", "last", "closed").alias("e"), "kinds")
    solved = solved.select(F.inline(F.arrays_zip("places", "e.edits", "e.roles", "kinds")).alias("place", "edits", "roles", "kind"))
    steps = solved.join(turns.drop("kind", "key"), "place")
    steps = steps.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit != ''")
    new = F.expr("substring(roles, step + 1, 1)")
    role = F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role"))
    own = F.col("edit") != "I"
    fault = F.array(*map(F.lit, FAULTS))[F.shiftright("kind", 2)]
    edits = steps.select(
        "conv_id", "place", "step", F.when(own, F.col("turn")).alias("turn"), "edit", role.alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"), F.when(own, fault).otherwise("").alias("fault"),
    )
    missing = F.expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0)").cast("long")
    gaps = turns.groupBy("conv_id").agg(missing.alias("gaps"))
    reports = joined.alias("j").join(gaps.alias("g"), F.expr("j.conv_id <=> g.conv_id"))
    return Repair(edits, reports.select("j.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"))


class _Digest:
    """The initials and the checksum of one conversation, taken turn by turn."""

    def __init__(self, conv_id: str):
        self.conv_id, self.letters, self.sum, self.between = conv_id, [], hashlib.sha256(), ""

    def add(self, edit: str, role: str, text: str) -> None:
        self.letters.append(edit)
        if edit != "D":
            self.sum.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> tuple[str, str, str]:
        return self.conv_id, "".join(self.letters), self.sum.hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, digest = ["id", "audit", "repaired_sha256"], None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(batch["id"], batch["edit"], batch["role"], batch["text"], strict=True):
            if digest is None or digest.conv_id != conv_id:
                done += [digest.row()] if digest else []
                digest = _Digest(conv_id)
            digest.add(*turn)
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([digest.row()] if digest else [], columns=columns)


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The reports of ``repair_conversations`` with ``audit``, the initials of all edits, and ``repaired_sha256``.

    The checksum is that of the repaired turns as ``role:text``, joined by
    line feeds. It is taken turn by turn, so a long conversation is never held
    as a whole.
    """
    repair = repair_conversations(conversations)
    turns = repair.edits.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"), "place", "step", "edit", "role", "text")
    turns = turns.repartition("id").sortWithinPartitions("id", "place", "step")
    digests = turns.mapInPandas(_digests, "id string, audit string, repaired_sha256 string")
    same = F.coalesce(repair.reports["conv_id"].cast("string"), F.lit("")) == digests["id"]
    return repair.reports.join(digests, same).drop("id")
