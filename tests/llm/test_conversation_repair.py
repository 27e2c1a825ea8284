"""Repairs against a search through all cheaper edits.  All turns are made up for the test."""

import heapq
import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, at string, turns string"


def plain_edits(roles, faults):
    """Take the cheapest and then first string of edits from a queue until one gives a sound conversation."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, i, made = heapq.heappop(queue)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, edits, made
        if not re.fullmatch("s?(ua)*u?", made):
            continue
        if i < len(roles):
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, made))
            if faults[i] in ".t":
                more = faults[i] == "t"
                heapq.heappush(queue, (cost + more, edits + "K", i + 1, made + roles[i]))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 2, edits + "R", i + 1, made + role))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", i, made + role))


turns = st.lists(st.tuples(st.sampled_from("ssuuuaaa-"), st.sampled_from("....tbd")), max_size=7)


@settings(max_examples=300, deadline=None)
@given(turns)
def test_cheapest_and_first_edits(turns):
    roles, faults = "".join(r for r, _ in turns), "".join(f for _, f in turns)
    cost, edits, made = repair.cheapest_edits(roles, faults)
    assert (cost, edits, made.replace(" ", "")) == plain_edits(roles, faults)


def plain_report(rows):
    """The same report from the rows of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda v: (v[0] is not None, v))
    seen, faults = set(), ""
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not said else "d" if (role, text) in seen else "." if said[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[0] if r[:1] in tuple("sua") else "-" for _, r, _ in rows)
    cost, edits, made = repair.cheapest_edits(roles, faults)
    left, at = [], iter(rows)
    for edit, role in zip(edits, made):
        _, old, text = (None, "", "") if edit == "I" else next(at)
        if edit != "D":
            left.append(f"{old if edit == 'K' else dict(u='user', a='assistant')[role]}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits, sha256("\n".join(left).encode()).hexdigest())


def check(spark, conversations, partitions=3):
    rows = [(c, *turn, "x", "y") for c, turns in conversations.items() for turn in turns]
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows[::-1], SCHEMA).repartition(partitions)).collect()}
    assert got == {c: plain_report(turns) for c, turns in conversations.items()}
    return got


def test_odd_conversations(spark):
    cases = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Yes?")],
        2: [(0, "user", "a."), (0, "user", "a."), (3, "user", "a."), (4, "assistant", "")],
        3: [(None, None, None), (None, "tool", "x"), (7, "user", "no end \t"), (7, "assistant", "ok. ")],
        4: [(5, "assistant", "  \n\x0b")],
        5: [(2, "user", "é😀."), (1, "assistant", "long. " * 50_000)],
        None: [(0, "user", "a."), (1, "assistant", "a.")],
    }
    got = check(spark, cases)
    assert got[1][5:] == (0, "KKK", sha256(b"system:Be kind.\nuser:Hi!\nassistant:Yes?").hexdigest())
    assert got[4][5:] == (3, "D", sha256(b"").hexdigest())
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_over_many_tasks(spark):
    said = ["user", "assistant", "assistant", "tool", "system"]
    long = [(i // 2, said[i * i % 5], f"{i % 1700}" + ". x"[i % 3]) for i in range(40_000)]
    check(spark, {1: long, 2: [(0, "user", "same.")] * 30_000, 3: [(0, "user", "one."), (1, "assistant", "two.")]}, 8)
