"""WARC archives, their capture index, and the URL filter."""

import base64
import hashlib
import random

from starmart.llm import url_filter, warc_archive
from starmart.llm.queries import URL_RULES


def test_archives_round_trip_in_order(spark, scratch_dir):
    rng = random.Random(1)
    payloads = [None, "", "a", "é\r\n\r\nWARC/1.1\r\n", "x" * 100_000, "same"]
    rows = [(i, rng.choice(["http://b.example.com/x", "https://www.example.com/", "http://a.example.com/?q=1", None]), rng.choice(payloads)) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_archive.write_archives(pages, scratch_dir + "/warc", records_per_file=7)
    got = warc_archive.capture_index(spark, scratch_dir + "/warc").collect()
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", -1))
    by_id = {int(r.record_id.split(":")[-1]): r for r in got}
    assert len(got) == len(by_id) == 200
    for i, _, html in rows:
        data, r = (html or "").encode(), by_id[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        holder = last[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if holder == i else ("revisit", f"urn:page:{holder}"))
    keys = [(r.url_key, r.captured_at, r.record_id) for r in got]
    assert keys == sorted(keys)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(12):
        runs = [sorted((rng.randint(0, 9), i) for i in range(rng.randint(0, 8))) for _ in range(k)]
        assert [*warc_archive.merge_runs(runs, [0, 1])] == sorted(x for r in runs for x in r)


def test_rules_and_parts_of_urls(spark):
    urls = {
        "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, None),
        "http://x.com?a://b/c": ("x.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_language_model_tells_similar_urls(spark):
    rng = random.Random(3)
    good = lambda: "".join(rng.choice(["news", "garden", "river"]) for _ in range(2))
    bad = lambda: "".join(rng.choice(["pills", "casino", "xxx"]) for _ in range(2))
    rows = [f"http://a.com/{good()}/{i}" for i in range(200)] + [f"http://b.com/{bad()}/{i}" for i in range(200)]
    rows += [f"http://c.org/{good()}" for _ in range(20)] + [f"http://c.org/{bad()}" for _ in range(20)]
    pages = spark.createDataFrame([*enumerate(rows)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("allow", "a.com/"), ("block", "b.com/")]).collect()}
    assert [got[i] for i in range(400, 440)] == ["allow"] * 20 + ["block"] * 20


def test_very_long_urls(spark):
    pages = spark.createDataFrame([(1, "http://x.org/" + "é𝒳x" * 30_000), (2, "http://b.com/x"), (3, None)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert len(got) == 3 and len(got[1].path) == 90_001 and got[1].score is not None
