"""Rows of one person are found without comparing pairs, as a comparison of all pairs finds them; all people are made up."""

import random

from tidewater.plans import education_jobs as E
from tidewater.plans.education_people import plain_name, same_people

SCHEMA = ("id long, full_name string, age long, education_level string, major string, year_started_education long, "
          "year_completed_education long, type_of_educational_institution string, average_grade double")


def test_names():
    alike = ["Zoe\u0308  Li", " zoë LI\n", "ZOË\u3000li"]
    assert {plain_name(n) for n in alike} == {"zoë li"}
    assert [plain_name(n) for n in (None, "", "  \t")] == [None] * 3


def test_same_people(spark):
    draw = random.Random(3)
    rows = []
    for i in range(260):
        name = draw.choice(["Ann Lee", "ann  lee ", "Bo", None, " "])
        rows.append((i * 3 % 261, name, draw.choice([None, 1, 2]), draw.choice(["a", "b"]), draw.choice([None, "m"]),
                     draw.choice([1, 2, 3]), draw.choice([1, 2, 3]), draw.choice(["x", "y", "z"]), draw.choice([0.5, 1.5, None, 2.5])))
    # a long chain, each link with another difference
    chain = [[7] * 7]
    for step in range(20):
        chain.append([v + (j == step % 7) for j, v in enumerate(chain[-1])])
    rows += [(1000 - i, "Chain", a, str(b), str(c), d, e, str(f), float(g)) for i, (a, b, c, d, e, f, g) in enumerate(chain)]
    rows = list({r[0]: r for r in rows}.values())

    parent = {r[0]: r[0] for r in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in rows:
        for b in rows:
            name = plain_name(a[1])
            if name and name == plain_name(b[1]) and sum(x == y for x, y in zip(a[2:], b[2:])) >= 6:
                low, high = sorted((top(a[0]), top(b[0])))
                parent[high] = low
    person = {i: top(i) for i in parent}
    sizes = list(person.values())
    want = {(i, p, sizes.count(p)) for i, p in person.items()}
    assert len(set(sizes)) > 60 and (1000, 980, 21) in want
    got = same_people(spark.createDataFrame(rows, SCHEMA).select(*E.ROW))
    assert {tuple(r) for r in got.collect()} == want
