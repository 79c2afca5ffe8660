"""Sets of parts that equal an open amount, against a search of all subsets. Amounts are made up."""

from __future__ import annotations

import random
from itertools import combinations

from tieout.operators.part_sums import explain_by_parts


def search(amounts, parts):
    """Fewest parts first; where two amounts want a part, the better one wins and the others look again."""
    left, waiting, done = dict(enumerate(sorted(parts))), list(amounts), {}
    while waiting:
        found = []
        for name, goal in waiting:
            for n in range(1, len(left) + 1):
                sets = [s for s in combinations(left, n) if sum(left[i][1] for i in s) == goal]
                if sets:
                    bits = lambda s, half: sum(1 << i for i in s if i % 2 == half)
                    found.append((n, name, goal, min(sets, key=lambda s: (bits(s, 0), bits(s, 1))), len(sets)))
                    break
        claims = {}
        for one in sorted(found):
            for i in one[3]:
                claims.setdefault(i, one)
        won = [one for one in found if all(claims[i] == one for i in one[3])]
        for n, name, _, chosen, ways in won:
            done[name] = (n, ways, [left.pop(i)[0] for i in sorted(chosen)])
        waiting = [(name, goal) for n, name, goal, *_ in found if name not in done]
    return done


def test_sets_equal_those_of_a_full_search(spark):
    rng = random.Random(11)
    amounts, parts, want = [], [], {}
    for card in range(70):
        own = [(f"p{i}", rng.choice([-7, -3, -2, 1, 4, 5, 9, 20])) for i in range(rng.randrange(8))]
        goals = [(f"a{card}-{i}", rng.choice([-5, 2, 6, 11, 13, 99])) for i in range(rng.randrange(4))]
        amounts += [(card, *g) for g in goals]
        parts += [(card, *p) for p in own]
        want.update({name: ("explained", *v) for name, v in search(goals, own).items()})
    amounts += [(None, "no card", 5), (77, "too many", 5), (78, "no parts", 5)]
    parts += [(None, "p", 5)] + [(77, f"p{i}", 5) for i in range(9)] + [(79, "not needed", 5)]
    want["too many"] = ("unresolved", 0, 0, [])
    a = spark.createDataFrame(amounts, "card int, name string, value long")
    p = spark.createDataFrame(parts, "card int, part string, value long")
    found = explain_by_parts(a, p, ["card"], a["value"], p["value"], most_parts=8).collect()
    got = {r.name: (r.status, r.n_parts, r.alternatives, [x.part for x in r.parts]) for r in found}
    assert got == {name: want.get(name, ("unexplained", 0, 0, [])) for _, name, _ in amounts}
    assert len([v for v in want.values() if v[1] > 2]) > 3
    assert not explain_by_parts(a.limit(0), p, ["card"], a["value"], p["value"]).count()
