"""Columns and completeness of the corpus jobs on whole tables."""

import hashlib
import re

import pytest

from txnrisk.llm import queries

JOBS = {
    queries.judge_pages: ("pages", ["page_id", "host", "path", "rule", "verdict"]),
    queries.group_exact_copies: ("documents", ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    queries.group_near_copies: ("documents", ["doc_id", "fingerprint", "component_id"]),
    queries.find_licenses: ("documents", ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
    queries.remove_repeated_strings: ("documents", ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
    queries.extract_pages: ("pages", ["page_id", "url", "text", "n_chars"]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_row_of_the_table_gets_its_row(spark, data_root, job):
    table, columns = JOBS[job]
    folder = f"{data_root}/odd"
    found = job(spark, folder)
    assert set(columns) <= set(found.columns)
    key = columns[0]
    ids = [r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect()]
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(ids)


def test_exact_copies_match_plain_groups(spark, data_root):
    folder = f"{data_root}/odd"
    groups = {}
    for doc, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(doc)
    want = {(d, max(docs), len(docs), d == max(docs), hashlib.sha256(text.encode()).hexdigest())
            for text, docs in groups.items() for d in docs}
    found = queries.group_exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_ranks_are_whole_and_in_order(spark, data_root):
    rows = queries.rank_documents(spark, f"{data_root}/sf0.001").collect()
    items = {}
    for r in rows:
        items.setdefault(r["item_id"], []).append((r["rank"], -r["score"], r["doc_id"]))
    for found in items.values():
        found.sort()
        assert [r[0] for r in found] == list(range(1, len(found) + 1)) and len(found) <= 50
        assert [r[1:] for r in found] == sorted(r[1:] for r in found)
