from __future__ import annotations

import random
import re
from collections import defaultdict

from sellstar.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_places, r.first_word, r.last_word, r.phrase_labels, r.labels) for r in df.collect()}


def test_phrases_and_notices(documents):
    notice = "/* Permission is hereby\n * granted, free of charge,\n * to any person obtaining\n * a copy of this software */"
    docs = documents(
        [
            (1, "mit license MIT-License. x Mit\nLicense"),
            (2, "word " * 500 + notice + " word" * 70),
            (3, "summit license, mit licenses"),
            (4, "Licensed under CC BY-NC 4.0."),
            (5, "under the terms of the GNU General Public License as published by the Free Software Foundation"),
            (6, "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
            (7, "Lizenz für Ümläute, the Apache License"),
        ]
    )
    rows = found(license_scan.scan_licenses(docs))
    assert rows[1] == (7, 3, 0, 5, ["mit"], ["mit"])
    assert rows[2][1:] == (0, None, None, [], ["mit"])
    assert rows[3][1:] == (0, None, None, [], [])
    assert rows[4][5] == ["cc-by-nc"]
    assert rows[5][4:] == (["gpl"], ["gpl"])
    assert rows[6][4:] == (["gpl"], ["gpl", "lgpl"])
    assert rows[7][:4] == (6, 1, 4, 4)


def test_every_block_over_the_threshold_is_found(documents):
    templates = [("a", "w1 w2 w3 w4 w5"), ("b", "w4 w5 w6 w7 w8 w9 w10 w11"), ("c", "w12 w13 w1")]
    rng = random.Random(5)
    texts = {i: " ".join(f"w{rng.choice(range(1, 30))}" for _ in range(rng.choice([3, 20, 90]))) for i in range(300)}
    expected = defaultdict(set)
    for i, text in texts.items():
        words = text.split()
        for start in range(0, len(words), 8):
            block = set(words[start : start + 16])
            for label, template in templates:
                wanted = set(template.split())
                if len(block & wanted) >= 0.6 * len(wanted):
                    expected[i].add(label)
    got = license_scan.scan_licenses(documents(texts.items()), templates, [], share=0.6)
    assert {r.doc_id: set(r.labels) for r in got.collect() if r.labels} == dict(expected)


def test_odd_rows_and_an_empty_table(documents, odd):
    rows = license_scan.scan_licenses(documents(odd)).collect()
    assert len(rows) == len(odd)
    assert {(r.doc_id, r.n_words) for r in rows if r.doc_id in (2, 3, 4, 5, 6)} == {(2, 0), (3, 0), (4, 0), (5, 2), (6, 40000)}
    assert all(not r.labels and r.score == 0 for r in rows)
    assert license_scan.scan_licenses(documents([])).count() == 0


def test_words_match_the_plain_expression(documents):
    texts = ["", " ", "a", ".a.", "É été\x00x\x7fy_z", "A1-b2\n\tC3", "  nbsp", "x  y"]
    rows = found(license_scan.scan_licenses(documents(enumerate(texts))))
    assert [rows[i][0] for i in range(len(texts))] == [len(WORD.findall(t)) for t in texts]
