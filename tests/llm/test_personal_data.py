"""Personal data by form, against the plain patterns, and by context.  All names, numbers and addresses are made up."""

import random
import re

from tidewater.llm.personal_data import find_personal_data, formed_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(digits[::-1])]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                (kind == "ip" and max(map(int, m[0].split("."))) > 255)
                or (kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)))
                or (kind == "phone" and not 8 <= len(digits) <= 15)
            ):
                continue
            found.append((kind, *m.span()))
    return found


def test_forms_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "4111111111111111", "@", ".", "a.b@c.de", "+1 (555) 010-9999", "1.2.3.4", "999", "é", " ", "-", "x", "0", "+"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert formed_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "a@", "+1", "a.", " ", "1 "):
        formed_spans(unit * 300_000)


def test_context_finds_unknown_forms(spark):
    filler = "the river was calm and nobody came to the old mill before noon"
    texts = [f"{filler} please reach me at user{k}@mail.example thanks" for k in range(8)]
    texts += ["ask them or reach me at 555-0142 today", "my badge id AB-771-2290 works", None, "", "built in 1998-2004 by hand", "x" * 200_000]
    texts += [f"reach me at ZX-{k}00-4711 now, badge id ZX-{k}00-4711" for k in range(4)]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, personal string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.personal] for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    assert got[0] == [("email", "user0@mail.example")]
    assert got[8] == [("context", "555-0142")]
    # "badge id" is learned from strings that "reach me at" gave away
    assert got[9] == [("context", "AB-771-2290")]
    assert got[14] == [("context", "ZX-000-4711")] * 2
    assert got[10] == got[11] == got[12] == got[13] == []
    assert find_personal_data(docs.limit(0)).collect() == []
