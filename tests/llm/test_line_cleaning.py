from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from sellstar.llm import line_cleaning


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(documents, odd):
    texts = ["a b c a b c a b", "x x x x", "a b\na b\n\n \na b", "#1 <b> é𝄞 |", "a b c d a b c e b c d", "one word\x0btwo"]
    rows = [*odd, *[(100 + i, t) for i, t in enumerate(texts)]]
    found = line_cleaning.clean_documents(documents(rows)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((r[0], *plain_measures(r[1] or "")) for r in rows)


def test_bad_lines_go_and_then_documents_that_lost_too_much(documents):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Weather"
    bars = " | ".join(f"item{i}" for i in range(200))
    found = {r.doc_id: r for r in line_cleaning.clean_documents(documents([
        (1, f"{menu}\n{good}\n### $$$ |||"), (2, f"{good}\n{bars}"), (3, "too short."),
    ])).collect()}
    assert found[1].clean_text == good and found[1].kept
    assert not found[2].base_failed and not found[2].kept
    assert found[3].base_failed and not found[3].kept


def test_lines_that_many_pages_of_a_source_share_are_furniture_in_any_language(documents):
    def story(i: int) -> str:
        return " ".join(f"sana{i}x{k}" for k in range(60)) + "."

    footer = "Kaikki oikeudet pidätetään"
    pages = [(i, f"{story(i)}\n {footer}\r\nrivi {i}", "fi", None if i % 2 else "lehti") for i in range(40)]
    quoted = [(100, f"{story(100)}\n{footer}", "fi", "muu")]  # one page of another source
    # Edited copies of one text do not make furniture of its lines.
    copies = [(200 + i, f"{story(200)}\nlyhyt rivi\nmuutos {i}", "fi", "muu") for i in range(30)]
    found = {r.doc_id: r for r in line_cleaning.clean_documents(documents([*pages, *quoted, *copies])).collect()}
    assert all(found[i].clean_text == f"{story(i)}\nrivi {i}" for i in range(40))
    assert all(found[r[0]].clean_text == r[1] for r in [*quoted, *copies])


def test_sentences_end_by_the_marks_of_their_script(documents):
    endings = {1: "।", 2: "؟", 3: "۔", 4: "。", 5: "።", 6: "॥", 7: "…"}
    letters = {1: "शब्द", 2: "كلمة", 3: "لفظ", 4: "词语", 5: "ቃል", 6: "पद", 7: "слово"}
    texts = {i: " ".join(f"{letters[i]}{k}" for k in range(60)) + mark for i, mark in endings.items()}
    texts[8] = " ".join(f"คำ{k}" for k in range(60))  # Thai has no such mark
    found = {r.doc_id: r for r in line_cleaning.clean_documents(documents(list(texts.items()))).collect()}
    assert all(found[i].kept and found[i].clean_text == text for i, text in texts.items())
    listing = ", ".join(f"item{k}" for k in range(60))
    assert line_cleaning.clean_documents(documents([(9, listing)])).first().clean_text == ""


def test_no_python_in_the_plan(documents):
    plan = line_cleaning.clean_documents(documents([(1, "a")])).select(F.col("kept"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_empty_table(documents):
    assert line_cleaning.clean_documents(documents([])).count() == 0
