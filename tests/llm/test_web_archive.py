import base64
import hashlib
import os

import pytest

from canopy.llm import web_archive


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    payloads = [None, "", "", "abc", "abc", "é漢\r\n\r\nWARC/1.1", "x" * 3_000_000, "long one"] + ["long one"] * 40 + [f"page {i}" for i in range(99)]
    rows = [(7 * i - 50, None if i % 9 == 0 else f"http://h/{i} \r\nX: é", p) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4)
    folder = os.path.join(scratch, "archive")
    web_archive.write_archive(table, folder, file_bytes=2000, least_revisit=least)
    first, want = {}, {}
    for i, _, p in sorted(rows):
        data = (p or "").encode()
        kept = first.setdefault(data, i) if len(data) >= least else i
        want[i] = (None if kept == i else kept, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), (p or "") if kept == i else None)
    found = web_archive.read_archive(spark, folder, payloads=True).collect()
    assert {r.id: (r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in found} == want
    assert {r.record_type for r in found if r.refers_to is None} == {"response"} and len(found) == len(rows)
    files = [f for f in os.listdir(folder) if f != "manifest"]
    assert len(files) > 3 and all(f.startswith("records-") for f in files)
    with pytest.raises(Exception, match="already exists"):
        web_archive.write_archive(table, folder)


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    web_archive.write_archive(table, f"{scratch}/none")
    assert web_archive.read_archive(spark, f"{scratch}/none").count() == 0


def test_missing_and_repeated_keys_lose_no_payload(spark, scratch):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (None, "a"), (None, "c"), (None, "c"), (None, None)]
    table = spark.createDataFrame([(i, None, p) for i, p in rows], "page_id bigint, url string, html string").repartition(4)
    web_archive.write_archive(table, f"{scratch}/keys", file_bytes=1)
    found = web_archive.read_archive(spark, f"{scratch}/keys", payloads=True).collect()
    want = [(1, None, "a"), (2, 1, None), (2, None, "b"), (2, None, "b"), (3, 2, None), (None, None, "a"), (None, None, "c"), (None, None, "c"), (None, None, "")]
    assert sorted(map(str, want)) == sorted(str((r.id, r.refers_to, r.payload)) for r in found)
    assert len({r.url for r in found if r.id is None}) == 4
