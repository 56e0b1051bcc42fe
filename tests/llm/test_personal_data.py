"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

from sellstar.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


def plain_spans(text: str) -> list:
    found = []
    for order, (kind, expression) in enumerate(PLAIN.items()):
        for m in re.finditer(expression, text):
            n = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 14 <= len(n) <= 19 and luhn(n),
                "phone": lambda: 10 <= len(n) <= 15,
            }[kind]
            if ok():
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(df) -> dict:
    return {r.doc_id: [(x.kind, x.start, x.end) for x in r.found if not x.by_context] for r in df.collect()}


def test_fixed_expressions(documents, odd):
    texts = [
        "a.b@c.example.d_e@f.example x@y z@@q.example é𝄞 w@v.example.",
        "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.4 1.2.3 9.9.9.9",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 5 5500005555555559",
        "+1 (212) 555-0100 +1+44 20 7946 0958 +123 +49.30.901820-0",
        "7" * 50_000 + " " + "1 " * 30_000 + "a" * 50_000,
    ]
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    found = spans(personal_data.find_personal_data(documents([*odd, *rows])))
    assert {i: found[i] for i, _ in rows} == {i: plain_spans(t) for i, t in rows}
    assert found[2] == found[6] == []


def test_contexts_of_known_values_find_unknown_ones(documents):
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    rows = [(i, f"text {i} paid with card {c} today") for i, c in enumerate(cards)]
    rows += [(50, "she paid with card AB-1234567 again"), (51, "built in year of AB-9999999 things")]
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert [(x.kind, x.value, x.by_context) for x in found[50]] == [("card", "AB-1234567", True)]
    assert found[51] == []


def test_an_identifier_found_once_is_marked_everywhere(documents):
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    rows = [(i, f"text {i} paid with card {c} today") for i, c in enumerate(cards)]
    rows += [(50, "she paid with card AB-1234567 again"), (51, "AB-1234567 came up, then CD-7654321")]
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert [(x.kind, x.start, x.end, x.by_context) for x in found[51]] == [("card", 0, 10, True)]


def test_unknown_identifiers_may_be_common_and_teach_further_contexts(documents):
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    texts = [f"text {i} paid with card {c} today" for i, c in enumerate(cards)]
    members = [f"AB-12345{i:02}" for i in range(12)]
    texts += [f"she paid with card {m} again" for m in members]
    texts += [f"the member id {m} is old" for m in members[:8]] + ["the member id XY-7654321 is new"]
    # Numbers that stand anywhere say that a context is not for identifiers only.
    texts += [f"we mailed to {i}.a@b.example now" for i in range(6)]
    texts += [f"{words} {n} now" for n in range(10000, 10005) for words in ("mailed to", "built in", "sum of", "up from")]
    found = personal_data.find_personal_data(documents(list(enumerate(texts)))).collect()
    extra = {x.value: x.kind for r in found for x in r.found if x.by_context}
    assert extra == {m: "card" for m in [*members, "XY-7654321"]}


def test_empty_table(documents):
    assert personal_data.find_personal_data(documents([])).count() == 0
