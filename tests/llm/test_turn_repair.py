import hashlib
import heapq
import random
import re

import pytest

from edupanel.llm import turn_repair as R

SOUND = re.compile("(s?(ua)+)?")


def brute_force(initials, faults):
    """Cheapest edits by uniform-cost search over whole edit strings."""
    heap, seen = [(0, "", 0, "")], {}
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(initials) and SOUND.fullmatch(out):
            return cost, audit
        state = (i, out[-1:], len(out) > 0)
        if seen.get(state, (cost, audit)) < (cost, audit) or not re.fullmatch("(s?(ua)*u?)?", out):
            continue
        seen[state] = (cost, audit)
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", i, out + role))
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if faults[i] not in (R.BLANK, R.DUPLICATE):
                extra = int(faults[i] == R.TRUNCATED)
                if initials[i] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, out + initials[i]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, out + role))


def test_search_finds_the_cheapest_and_first_edits():
    chance = random.Random(4)
    for _ in range(3000):
        n = chance.randrange(9)
        initials = [chance.choice(["u", "a", "u", "a", "s", "t", ""]) for _ in range(n)]
        faults = [chance.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        assert R.cheapest_edits(initials, faults) == brute_force(initials, faults), (initials, faults)


def test_long_conversations_are_searched_quickly():
    chance = random.Random(1)
    initials = ["ua"[(i + (chance.random() < 0.1)) % 2] for i in range(20_000)]
    cost, audit = R.cheapest_edits(initials, [chance.choice([0] * 9 + [3]) for _ in initials])
    assert cost > 0 and len(audit) >= len(initials)


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up conversations: sound, damaged, without an id, and with nulls.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut off"), (2, 5, "assistant", " \n"),
        (None, None, None, None), (None, 1, "user", "Why?"),
    ]
    df = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, place int")
    return df, R.repair_report(df, df)


def test_report(repaired):
    got = {r.conv_id: r for r in repaired[1].collect()}
    assert (got[1].cost, got[1].audit, got[1].illegal) == (0, "KKK", 0)
    two = got[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (3, 1, 1, 1, 2, 7, "KDKD")
    assert two.repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:cut off").hexdigest()
    assert (got[None].blank, got[None].gaps, got[None].cost, got[None].audit) == (1, 0, 5, "DKI")


def test_conversations_without_rows_and_empty_tables(spark, repaired):
    df, _ = repaired
    nothing = hashlib.sha256(b"").hexdigest()
    rows = R.repair_report(df, df.where("conv_id = 1")).where("conv_id = 2").collect()
    assert [tuple(r) for r in rows] == [(2, 0, 0, 0, 0, 0, 0, "", nothing)]
    assert R.repair_report(df.limit(0), df.limit(0)).count() == 0
