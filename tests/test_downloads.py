"""Parallel downloads over file:// URLs: content for good ones, a recorded failure for the rest."""

import os
import time
import uuid

from tessella.operators.downloads import fetch_urls, fetched_usable


def test_fetch_records_content_and_failures(spark, tmp_path):
    page = tmp_path / "page.html"
    page.write_bytes(b"<html>made-up page for the test</html>")
    rows = [(1, page.as_uri()), (2, (tmp_path / "missing.jpg").as_uri()), (3, None), (4, "   ")]
    df = spark.createDataFrame(rows, "id int, url string")
    got = {r["id"]: r for r in fetched_usable(fetch_urls(df, "url", timeout=5)).collect()}
    assert got[1]["ok"] and got[1]["content"] == page.read_bytes() and got[1]["n_bytes"] == len(page.read_bytes())
    assert not got[1]["usable"]  # a page is not an image
    for i in (2, 3, 4):
        assert not got[i]["ok"] and got[i]["error"]


def test_a_host_never_serves_more_downloads_than_it_has_lanes(spark, tmp_path):
    folder = str(tmp_path)

    def stand_in(url, timeout):
        """Tells how many downloads are under way, by a file for each."""
        mark = os.path.join(folder, uuid.uuid4().hex)
        open(mark, "w").close()
        under_way = len(os.listdir(folder))
        time.sleep(0.01)
        os.unlink(mark)
        return True, 200, None, under_way, None, url.encode()

    df = spark.createDataFrame([(k, f"https://one.example.com/{k}") for k in range(200)], "id int, url string")
    got = fetch_urls(df, lanes_per_host=3, fetch=stand_in).collect()
    assert len(got) == 200 and all(r["content"].decode() == r["url"] == f"https://one.example.com/{r['id']}" for r in got)
    assert 1 < max(r["n_bytes"] for r in got) <= 3
