"""URL rules and web archives on pages made up for the tests."""

import base64
import hashlib
import os
from glob import glob

import pytest

from crease.llm.url_filter import PAGE_RULES, Cascade, filter_urls
from crease.llm.warc import find_captures, read_captures, read_range, write_archive, write_index


def test_cascade_is_exact(spark):
    universe = spark.range(20000).selectExpr("concat('key', id) AS key")
    listed = universe.where("key LIKE '%7'")
    cascade = Cascade(listed, universe)
    assert len(cascade.levels) > 1
    wrong = universe.where(cascade.contains(universe["key"]) != universe["key"].like("%7"))
    assert wrong.count() == 0


def test_longest_rule_decides(spark):
    cases = [("http://a.example.org/es/1", "org", "example.org/es/", "block"), ("http://EXAMPLE.org/en/19?x", "", "example.org/en/1", "block"),
             ("http://b.org/en/1", "", "org/", "allow"), ("https://borg/x", "", None, "allow"), ("http://a.org", "", None, "allow"),
             ("x://a.com/de/", "", "com/de/", "block"), (None, "", None, "allow"), ("no scheme", "", None, "allow"), ("http://a.com/d", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, PAGE_RULES).collect()}
    assert found == {i: (c[2], c[3]) for i, c in enumerate(cases)}
    assert filter_urls(pages.limit(0), PAGE_RULES).count() == 0


def test_archive_round_trip(spark, workdir):
    html = ["<p>é\r\n\r\n</p>", "same", "same", "", None, "x" * 50000, "same"]
    rows = [(i, f"http://h{i % 2}.example.com/p?q={i % 3}" if i else None, h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archive, index = f"{workdir}/warc", f"{workdir}/index"
    write_archive(pages, archive)
    write_index(spark, archive, index)
    found = {int(r["page_id"]): r for r in read_captures(spark, archive, index).collect()}
    for i, _, text, _ in rows:
        data = (text or "").encode()
        same = max(j for j, h in enumerate(html) if (h or "") == (text or ""))
        assert found[i]["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode() and found[i]["size"] == len(data)
        assert found[i]["type"] == ("response" if same == i else "revisit")
        assert found[i]["refers_to"] == (None if same == i else str(same))
        assert found[i]["payload"] == (data.decode() if same == i else None)
    line, = find_captures(spark, index, rows[5][1])
    headers, payload = read_range(spark, line["file"], line["start"], line["length"])
    assert headers["WARC-Target-URI"] == rows[5][1] and payload == html[5].encode()
    assert find_captures(spark, index, "http://none.example.com/") == []


def test_damaged_payloads_are_found(spark, workdir):
    pages = spark.createDataFrame([(1, "http://a.org/", "some text")], "page_id long, url string, html string")
    write_archive(pages.coalesce(1), f"{workdir}/warc")
    write_index(spark, f"{workdir}/warc", f"{workdir}/index")
    # The text is changed on purpose.
    file, = (f for f in glob(f"{workdir}/warc/part-*") if "some text" in open(f, newline="").read())
    data = open(file, "rb").read().replace(b"some text", b"sama text")
    damaged = f"{workdir}/damaged"
    os.mkdir(damaged)
    with open(f"{damaged}/part-0", "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="damaged record"):
        read_captures(spark, damaged, f"{workdir}/index").collect()
