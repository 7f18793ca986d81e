"""Columns that the queries derive from their operators, on small made-up tables."""

import base64
import hashlib

from eventlens.llm import queries
from eventlens.session import run_dir


def test_archived_pages(spark):
    html = {1: "same é", 2: "same é", 3: None, 4: "", 5: "other"}
    rows = [(i, f"http://h/{i}", text) for i, text in html.items()] + [(5, "http://h/5b", "same é"), (2, "http://h/2b", "another")]
    folder = run_dir(spark, "pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    newest = {}
    for i, _, text in rows:
        newest[text or ""] = max(i, newest.get(text or "", i))
    want = []
    for i, _, text in rows:
        data = (text or "").encode()
        first = newest[text or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if i == first else "revisit", None if i == first else first))
    assert sorted(map(tuple, queries.archive_pages(spark, folder).collect()), key=str) == sorted(want, key=str)
