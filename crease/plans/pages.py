"""Jobs over stored statistics pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import fresh_path
from crease.sources.files import write_csv
from crease.sources.html_tables import extract_tables, typed_records
from crease.sources.tables import read_table, stored


# Different header names of all pages; each becomes a column of the CSV.
MAX_HEADERS = 1000


def stats_page_extract(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Header names and cells of each page's records table, stacked over all pages.

    The records are also written as headed CSV to ``output`` (a new folder by default), one
    column per header name (names that differ only by case share one); ``width_ok`` flags
    rows whose width differs from their header.
    """
    extracted = stored(extract_tables(read_table(spark, root, "stat_pages")), fresh_path(spark, "page_records"))
    write_csv(records_by_header(extracted), output or fresh_path(spark, "page_records_csv"))
    return extracted


def records_by_header(extracted: DataFrame) -> DataFrame:
    """One text column per header name; cells under an empty header go to ``unnamed``."""
    found = extracted.select(F.explode("headers").alias("h")).distinct().limit(MAX_HEADERS + 1).collect()
    if len(found) > MAX_HEADERS:
        raise ValueError(f"the pages have more than {MAX_HEADERS} different headers")
    spellings: dict[str, list[str]] = {}
    for header in sorted(r["h"] or "" for r in found):
        spellings.setdefault(header.lower(), []).append(header)
    cell = lambda h: F.try_element_at("cells", F.nullif(F.array_position("headers", h), F.lit(0)).cast("int"))
    return extracted.select("page_id", "row_no", "width_ok", *(
        F.coalesce(*map(cell, names)).alias(f"record {names[0] or 'unnamed'}") for names in spellings.values()))


def page_records_typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_records(extract_tables(read_table(spark, root, "stat_pages")))
