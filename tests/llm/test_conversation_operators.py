"""Turn repair and the prefix trie against brute force, on small invented conversations."""

import hashlib
import itertools
import random
import re

import pytest

from tidewater.llm import prefix_trie, queries, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_repair(rows):
    """Try all edit strings in order of cost; rows are (role, text, fault)."""
    best = None
    for total in range(3 * len(rows) + 1):
        stack, found = [(0, 0, "", [])], []
        while stack:
            i, cost, audit, out = stack.pop()
            initials = "".join(r[:1] or "_" for r, _ in out)
            if cost > total or not re.fullmatch(r"s?(ua)*u?", initials):
                continue
            if i == len(rows) and cost == total and re.fullmatch("(s?(ua)+)?", initials):
                found.append((audit, out))
            for r in ("user", "assistant"):
                stack.append((i, cost + 2, audit + "I", [*out, (r, "")]))
            if i < len(rows):
                role, text, fault = rows[i]
                stack.append((i + 1, cost + 3, audit + "D", out))
                if fault not in "bd":
                    cost += fault == "t"
                    stack.append((i + 1, cost, audit + "K", [*out, (role, text)]))
                    for r in ("user", "assistant"):
                        stack.append((i + 1, cost + 2, audit + "R", [*out, (r, text)]))
        if found:
            best = (total, *min(found))
            break
    return best


def blank(value):
    return " " if value is None else value


def brute_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, blank(t[1]), hashlib.md5(f"{blank(t[1])}\n{blank(t[2])}".encode()).hexdigest()))
    seen, rows, count = set(), [], {"b": 0, "d": 0, "t": 0, "-": 0}
    for _, role, text in turns:
        role, text = blank(role), blank(text)
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "-"
        seen.add((role, text))
        count[fault] += 1
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[0][:1], b[0][:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in itertools.pairwise(rows))
    cost, audit, out = brute_repair(rows)
    return (gaps, count["b"], count["d"], count["t"], illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out)))


def test_repairs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["Yes.", "Why?", "so", "", " \n", None, "é!", "Yes.\t"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    convs = {
        c: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"n{rng.random()}.")
            for _ in range(rng.randint(1, 5))]
        for c in range(60)
    }
    rows = [(c, *t) for c, ts in convs.items() for t in ts]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in [*convs, 99]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in queries.repaired_conversations(turns, everyone).collect()}
    want = {c: brute_report(ts) for c, ts in convs.items()} | {99: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert got == want


def test_long_runs_cost_the_same_as_single_turns():
    rng = random.Random(2)
    for _ in range(200):
        runs = [(rng.choice("sua?") + rng.choice("bdt--"), rng.randint(1, 9)) for _ in range(rng.randint(1, 4))]
        singles = [(symbol, 1) for symbol, n in runs for _ in range(n)]
        assert turn_repair.cheapest_edits(runs) == turn_repair.cheapest_edits(singles)
    cost, audit = turn_repair.cheapest_edits([("u-", 100_000)])
    assert (cost, len(audit)) == (100_000, 100_000)  # every second turn becomes the assistant's


def test_empty_conversations_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.repaired_conversations(none, none).collect() == []
    assert prefix_trie.prefix_trie(none).collect() == []


def brute_trie(convs):
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        out.add((min(members), len(path), parent, len(members), children, len(leaves), saved, sha(ends)))
    return out


@pytest.mark.parametrize("width", [1, 3, 8])
def test_trie_equals_brute_force(spark, width):
    rng = random.Random(width)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randint(0, 9))] for c in range(1, 60)}
    convs |= {c: [("user", "x" * 30)] * 20 for c in (100, 101, 7000)}
    rows = [(c, k or None, r or None, t or None) for c, ts in convs.items() for k, (r, t) in enumerate(ts)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in [*convs, *convs]], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, everyone, width).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_trie(convs)
