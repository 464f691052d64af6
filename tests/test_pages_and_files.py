"""Stored-page extraction and CSV reading and writing."""

import os
from pyspark.sql import types as T
from crease.sources.html_tables import extract_tables, page_rows, typed_records

# A made-up statistics page for the test: a decoy table outside the container, a styled
# decoy inside it, the records table, and a styled notes table.
PAGE = """<html><body>
<table class="engineTable"><tr><td>outside</td></tr></table>
<div id="ciHomeContentlhs"><div class="pnl650M">
<table class="engineTable" style="width:100%"><tr><td>decoy</td></tr></table>
<table class="engineTable"><thead><tr>
<th><a href="#">Player</a></th><th>Runs</th><th>HS</th><th></th></tr></thead>
<tbody>
<tr class="data1"><td><a href="/p/1">A &amp; B</a> (X)</td><td><b>120</b></td><td>45*</td></tr>
<tr class="data1"><td>Plain</td><td></td><td><img src="f.gif"/></td></tr>
<tr class="note"><td>not a record</td></tr>
</tbody></table>
<table class="engineTable" style="color:red"><tr><td>notes</td></tr></table>
</div></div></body></html>"""


def test_page_rules():
    rows = page_rows(7, PAGE)
    assert rows == [(7, 1, ["Player", "Runs", "HS"], ["A & B", "120", "45*"], True),
                    (7, 2, ["Player", "Runs", "HS"], ["Plain", None], False)]
    assert page_rows(8, "<html><body>Server error</body></html>") == []


def test_typed_records(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id long, html string")
    rec = typed_records(extract_tables(pages)).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r["player"], r["runs"], r["highest_score"], r["not_out"], r["matches"]) == ("A & B", 120, 45, True, None)
