"""Find secrets in texts: known formats, and strings too random to be written text.

Known formats are matched by pattern.  Other long strings of letters and digits go
through a battery of randomness tests for the encoding they seem to use: are all symbols
equally frequent (chi-squared), do the upper and lower half of the alphabet alternate as
by chance (runs), and is each symbol independent of the one before (serial correlation)?
Written words, identifiers and numbers fail at least one test.

Short strings fail less easily, and among millions some fail by chance.  So strings are
grouped by encoding and length, and a Benjamini-Hochberg threshold per group controls how
many true secrets are thrown out.  No length is left out: of strings of 20 to 30 letters,
some words are reported too, rather than a secret missed.

Everything is SQL expressions; strings are compared only through aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import text_column
from crease.sources.tables import read_table

# Kind, pattern, group whose length counts, and its least length.
KNOWN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of hex digits are matched whole, so shorter ones need not be listed.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

# Encoding, the strings that use it, and its symbols.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = [
    ("decimal", r"^[0-9]+$", DIGITS),  # numbers are no secrets
    ("hex", r"^(?=.*[0-9])[0-9a-fA-F]+$", DIGITS + "abcdef"),
    ("lower", r"^[a-z]+$", LOWER),
    ("upper", r"^[A-Z]+$", UPPER),
    ("base32", r"^[A-Z2-7]+$", UPPER + "234567"),
    ("base36", r"^(?=.*[0-9])[a-z0-9]+$", LOWER + DIGITS),
    ("base64", r"", UPPER + LOWER + DIGITS + "+/"),
]
# Share of true secrets that the tests may throw out.
FALSE_REJECTIONS = 0.05
# Strings are counted by the logarithm of their p-value, in this many steps per factor of e.
STEPS = 20


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length of the text in front of it, after the match before."""
    return F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to about 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(strings: DataFrame) -> DataFrame:
    """``strings(value)`` with ``encoding`` and ``p``, small if ``value`` is not random."""
    value = F.col("value")
    forms = F.array(*(F.struct(F.lit(n).alias("encoding"), F.lit(s).alias("symbols"),
                              value.rlike(p).alias("fits")) for n, p, s in ENCODINGS))
    coded = (strings.withColumn("form", F.get(F.filter(forms, lambda k: k.getField("fits")), F.lit(0)))
             .select("*", "form.encoding", "form.symbols"))
    # One form per symbol: hex in lower case, the URL-safe alphabet as the usual one, no padding.
    plain = F.translate(F.when(F.col("encoding") == "hex", F.lower("value")).otherwise(value), "-_=", "+/")
    coded = (coded.withColumn("plain", plain).withColumn("n", F.length("plain").cast("double"))
             .withColumn("m", F.length("symbols").cast("double"))
             .withColumn("codes", F.transform(F.split("plain", ""), lambda c: F.call_function("instr", F.col("symbols"), c).cast("double"))))
    squares = F.aggregate(F.split("symbols", ""), F.lit(0.0), lambda total, c: total + F.pow(
        F.length("plain") - F.length(F.replace(F.col("plain"), c, F.lit(""))), F.lit(2.0)))
    chi = F.col("m") / F.col("n") * squares - F.col("n")
    uneven = (chi - (F.col("m") - 1)) / F.sqrt(2 * (F.col("m") - 1))

    high = F.transform("codes", lambda c: (c > F.col("m") / 2).cast("int"))
    changes = lambda a: F.aggregate(F.zip_with(F.slice(a, 2, F.size(a)), a, lambda x, y: F.coalesce((x != y).cast("int"), F.lit(0))),
                                    F.lit(0), lambda t, x: t + x)
    coded = coded.withColumn("high", high).withColumn("n1", F.aggregate("high", F.lit(0), lambda t, x: t + x).cast("double"))
    both = 2 * F.col("n1") * (F.col("n") - F.col("n1"))
    expected, spread = both / F.col("n") + 1, F.sqrt(F.greatest(both * (both - F.col("n")), F.lit(1e-9)) / (F.col("n") * F.col("n") * (F.col("n") - 1)))
    runs = F.when(both == 0, 8.0).otherwise(F.abs((changes(F.col("high")) + 1 - expected) / F.greatest(spread, F.lit(1e-9))))

    mean = F.aggregate("codes", F.lit(0.0), lambda t, x: t + x) / F.col("n")
    coded = coded.withColumn("mean", mean)
    off = F.transform("codes", lambda c: c - F.col("mean"))
    coded = coded.withColumn("off", off)
    total = F.aggregate("off", F.lit(0.0), lambda t, x: t + x * x)
    lagged = F.aggregate(F.zip_with(F.slice("off", 2, F.size("off")), "off", lambda x, y: F.coalesce(x * y, F.lit(0.0))),
                         F.lit(0.0), lambda t, x: t + x)
    serial = F.when(total == 0, 8.0).otherwise(F.abs(lagged / total * F.sqrt("n")))
    coded = coded.withColumns({"uneven": uneven, "runs": runs, "serial": serial})
    # Three tests: the smallest p-value counts three times.
    smallest = F.least(_tail(F.col("uneven")), 2 * _tail(F.col("runs")), 2 * _tail(F.col("serial")))
    return coded.withColumn("p", F.least(F.lit(1.0), 3 * smallest)).select(
        *strings.columns, "encoding", "p")


def keep_random(tested: DataFrame, rate: float = FALSE_REJECTIONS) -> DataFrame:
    """The strings that stay random under false-discovery control within encoding and length."""
    tested = tested.where("encoding <> 'decimal'") \
        .withColumn("size", F.floor(F.log2(F.length("value").cast("double")))) \
        .withColumn("step", F.floor(-F.log("p") * STEPS))
    # About 1000 counts per group stand for all its strings; p-values are rounded up.
    counts = tested.groupBy("encoding", "size", "step").agg(F.count(F.lit(1)).alias("strings"))
    group = Window.partitionBy("encoding", "size")
    upto = F.sum("strings").over(group.orderBy(F.desc("step")))
    rejected = F.exp(-F.col("step") / STEPS) <= rate * upto / F.sum("strings").over(group)
    limits = (counts.withColumn("rejected", rejected)
              .groupBy("encoding", "size").agg(F.min(F.when(F.col("rejected"), F.col("step"))).alias("limit")))
    return tested.join(F.broadcast(limits), ["encoding", "size"]).where(
        F.col("limit").isNull() | (F.col("step") < F.col("limit")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, one row per document.

    Spans are ``kind:start:end`` in code points, end exclusive.  Kinds are ``assign`` (a
    value given to a password, secret, token or API key), ``access`` (access key ids),
    ``hex`` (24 hex digits or more) and ``random``.  A random string that overlaps another
    kind's span is not listed again.  NULL counts as the empty text.

    Returns ``<id_col>, n_assign, n_access, n_hex, base_sha256, spans``; the digest covers
    the known formats' spans.
    """
    text = docs.select(docs[id_col].alias("id"), text_column(docs, text_col))
    kinds = [*KNOWN, RANDOM]
    # Small rows without the texts; their numbers must survive a lost executor.
    rows = text.select("id", *(_matches(F.col("_text"), pattern).alias(f"m{i}") for i, (_, pattern, _, _) in enumerate(kinds)))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    every = None
    for i, (kind, pattern, group, least) in enumerate(kinds):
        found = rows.where(F.size(f"m{i}") > 1).select("row", F.posexplode(f"m{i}").alias("place", "m"))
        found = found.select("row", F.lit(i).alias("kind"), "place", F.col("m.gap").alias("gap"), F.col("m.match").alias("match"))
        every = found if every is None else every.union(found)
    along = Window.partitionBy("row", "kind").orderBy("place")
    spans = (every.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(along))
             .where("match is not null").withColumn("start", F.col("end") - F.length("match")))
    value = F.when(F.col("kind") == 0, F.regexp_extract("match", KNOWN[0][1], KNOWN[0][2])).otherwise(F.col("match"))
    least = F.get(F.array(*(F.lit(k[3]) for k in kinds)), F.col("kind"))
    spans = spans.withColumn("value", value).where(F.length("value") >= least).select("row", "kind", "start", "end", "value")

    # Random strings must not overlap a known format's span.
    base = F.col("kind") < len(KNOWN)
    order = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(base, F.col("end"))).over(order)
    after = F.min(F.when(base, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    spans = spans.withColumn("free", free).where(base | F.col("free")).drop("free").checkpoint()

    random = keep_random(randomness(spans.where(~base)))
    columns = ["row", "kind", "start", "end"]
    listed = spans.where(base).select(*columns).union(random.select(*columns))
    names = F.array(*(F.lit(k[0]) for k in kinds))
    written = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", F.get(names, s.getField("kind")), s.getField("start").cast("string"), s.getField("end").cast("string"))), ",")
    per_row = listed.groupBy("row").agg(
        *(F.count_if(F.col("kind") == i).alias(f"n_{k[0]}") for i, k in enumerate(KNOWN)),
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    known = F.filter("all", lambda s: s.getField("kind") < len(KNOWN))
    return rows.select("row", "id").join(per_row, "row", "left").select(
        F.col("id").alias(id_col), *(F.coalesce(f"n_{k[0]}", F.lit(0)).cast("long").alias(f"n_{k[0]}") for k in KNOWN),
        F.sha2(F.coalesce(written(known), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(written(F.col("all")), F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(read_table(spark, root, "documents"))
