"""Allow and block rules for URLs, matched by a sorted sweep.

A host is written with its labels reversed (``com.example.www.``), so a host
and all its subdomains form one interval of the sorted hosts, and the
intervals of the rules nest.  Rules and URLs are sorted together, and a sweep
keeps the stack of rules whose interval holds the current host.  Of the rules
on the stack whose path starts the URL's path, the longest wins.

Scaling: rows are dealt to sections by the last two labels of the host and a
spread number, so a host with a third of all URLs fills ``spread`` sections.
A rule is copied to the sections of its own two labels, a rule for a whole
top-level domain to every section.  No rule table is broadcast, and a task holds no
more than the rules that contain its current host.

Defined cases: a URL that is null or has no ``://`` has an empty host and path
and meets no rule.  Repeated URLs are judged row by row.  Of rules equal in
host and path the smallest verdict counts.  Rules with a null host or path are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.tables import read

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"
SPREAD = 64
SECTIONS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the path, ASCII letters in lower case, or empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host up to the query or fragment, or empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _section(domain: Column, number: Column) -> Column:
    return F.pmod(F.xxhash64(domain, number), F.lit(SECTIONS)).cast("int")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted rows: a rule row opens its interval, a URL row asks the open ones."""
    section, stack = None, []  # stack: (host prefix, {path: (rule, verdict)}, path lengths)
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(batch.num_columns)]
        out: tuple[list, ...] = ([], [], [], [], [])
        for at, key, is_url, row_id, host, path, verdict in zip(*columns, strict=True):
            if at != section:
                section, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                _, paths, lengths = stack[-1]
                if path not in paths:
                    paths[path] = (f"{host}{path}", verdict)
                    if len(path) not in lengths:
                        lengths.append(len(path))
                continue
            fits = [
                paths[path[:n]]
                for _, paths, lengths in stack
                for n in lengths
                if n <= len(path) and path[:n] in paths
            ]
            rule, decided = max(fits, key=lambda fit: len(fit[0]), default=(None, None))
            for column, value in zip(out, (row_id, host, path, rule, decided), strict=True):
                column.append(value)
        types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, types, strict=True)],
            ["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains.  URLs that meet no rule get ``default``.
    """
    url = F.col("url")
    urls = pages.select(F.col("page_id").cast("bigint"), url_host(url).alias("host"), url_path(url).alias("path"))
    domain = F.substring_index(F.col("host"), ".", -2)
    spread = F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int")
    asked = urls.select(
        _section(domain, spread).alias("section"),
        reversed_host(F.col("host")).alias("key"),
        F.lit(True).alias("is_url"),
        "page_id",
        "host",
        "path",
        F.lit(None).cast("string").alias("verdict"),
    )
    copies = F.when(
        F.instr("host", ".") > 0,
        F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda k: _section(domain, k))),
    ).otherwise(F.sequence(F.lit(0), F.lit(SECTIONS - 1)))
    held = (
        rules.filter("host IS NOT NULL AND path IS NOT NULL")
        .select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .select(
            F.explode(copies).alias("section"),
            reversed_host(F.col("host")).alias("key"),
            F.lit(False).alias("is_url"),
            F.lit(None).cast("bigint").alias("page_id"),
            "host",
            "path",
            "verdict",
        )
    )
    return (
        asked.unionByName(held)
        .repartition("section")
        .sortWithinPartitions("section", "key", "is_url", "path", "verdict")
        .mapInArrow(_sweep, "page_id BIGINT, host STRING, path STRING, rule STRING, verdict STRING")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block verdict on the URL of every page under the standing rules."""
    rules = spark.createDataFrame(RULES, "host STRING, path STRING, verdict STRING")
    return judge_urls(read(spark, root, "pages"), rules)
