from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sellstar.llm import exact_dedup
from sellstar.llm.shared import with_marks, with_row_key


def verdicts(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=str)


def test_largest_id_of_equal_texts_stays(documents):
    docs = documents([(1, "a b"), (2, "a b"), (3, "a  b"), (9, "a b"), (4, None), (5, "")])
    assert verdicts(exact_dedup.exact_duplicates(docs)) == [
        (1, 9, 3, False), (2, 9, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (9, 9, 3, True),
    ]


def test_one_of_repeated_rows_stays_and_columns_are_whole(documents, odd):
    docs = documents(odd)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r[1] or "" for r in odd})


def test_texts_that_share_a_digest_are_told_apart(documents):
    docs = documents([(1, "ab"), (2, "ax"), (3, "ab"), (4, "b")])
    found = exact_dedup.exact_duplicates(docs, digest=lambda text: F.substring(text, 1, 1))
    assert verdicts(found) == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)]


def test_verdicts_equal_plain_groups_also_for_large_ones(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES_TOGETHER", 3)
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "ab", "b c", None, str(i)])) for i in range(150)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = sorted(((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids), key=str)
    assert verdicts(exact_dedup.exact_duplicates(documents(rows))) == expected
    # Also when all texts share their first letter as digest.
    found = exact_dedup.exact_duplicates(documents(rows), digest=lambda text: F.substring(text, 1, 1))
    assert verdicts(found) == expected


def test_rows_that_stay_are_not_shuffled(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(2000)])
    rows = with_row_key(docs, {"doc_id": "doc_id"})
    lost = rows.where("doc_id % 7 = 0").select("_file", "_row")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many rows were lost
    try:
        left = exact_dedup.without_rows(docs, lost)
        assert sorted(r.doc_id for r in left.collect()) == [i for i in range(2000) if i % 7]
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_marks_reach_over_many_blocks_of_a_file(spark):
    rows = spark.range(100_000).select(F.lit(5).cast("long").alias("_file"), F.col("id").alias("_row"))
    named = rows.where("_row % 3 = 0 OR _row BETWEEN 32760 AND 32775")
    wrong = with_marks(rows, named).where("_marked != (_row % 3 = 0 OR _row BETWEEN 32760 AND 32775)")
    assert wrong.count() == 0


def test_state_goes_on_from_earlier_runs(spark, tmp_path):
    inbox, state, groups = (str(tmp_path / x) for x in ("inbox", "state", "groups"))
    schema = "digest string, doc_id long, _file long, _row long"
    for rows in ([("x", 1, 0, 0), ("y", 2, 0, 1)], [("x", 3, 1, 0)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(inbox)
        exact_dedup.update_state(spark, inbox, state, groups)
    last = exact_dedup.latest_groups(spark, groups).select("digest", "keeper.doc_id", "group_size")
    assert sorted(map(tuple, last.collect())) == [("x", 3, 2), ("y", 2, 1)]


def test_empty_table(documents):
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents([])).count() == 0
