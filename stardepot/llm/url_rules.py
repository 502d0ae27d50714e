"""URL filter: allow and block rules for hosts and path prefixes.

A list entry names a host and the start of a path, such as ``example.org/es/``.
It covers the host with all its subdomains and every path that begins with the
entry's path. The list may hold millions of entries, so pages are not compared
with it directly:

1. Every page is cut down to the canonical URLs an entry for it could have:
   one for each listed shape (labels in the host, characters in the path).
2. A blocked Bloom filter of the listed URLs discards almost all of them. Its
   bits lie in 64-bit blocks, one row per block; one look-up answers a URL.
3. The few that pass meet the list in an exact hash join, which removes the
   filter's false positives.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.llm.shared import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The crawl's standing rules: host, start of the path, verdict.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BLOCKS = 1 << 16  # 64-bit blocks of the filter: at most 65,536 small rows reach every task
BITS_PER_URL = 3


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int")


def _bits(url: Column) -> Column:
    """The bits of ``url`` within its block, as a 64-bit mask."""
    second = F.xxhash64(url, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_URL):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(urls: DataFrame, column: str) -> DataFrame:
    """Blocked Bloom filter of ``urls[column]``: block, bits. Only blocks with a bit set have a row."""
    return urls.groupBy(_block(F.col(column)).alias("block")).agg(F.bit_or(_bits(F.col(column))).alias("bits"))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict of every row.

    ``rules`` has host, path and verdict (``allow`` or ``block``). The longest
    fitting rule decides; among equally long ones the longer host, then
    ``block``. Without a fitting rule, ``rule`` is null and the page is
    allowed: the filter only holds back what is listed. Columns of ``pages``
    named like a result are replaced. A null URL, or one without ``://``, has
    an empty host and path and fits no rule. Repeated pages are judged alike;
    an empty table gives an empty result.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        F.col("verdict"),
    )
    # Shapes are few: a host has at most 127 labels and listed paths are short.
    shapes = [tuple(r) for r in listed.select("labels", "path_length").distinct().collect()]
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})

    def entry(labels: int, length: int) -> Column:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))

    possible = (
        parsed.where(F.col("host") != "")
        .select("host", "path", F.explode(F.array(*[entry(*s) for s in shapes])).alias("rule"))
        .where(F.col("rule").isNotNull())
        .withColumns({"block": _block(F.col("rule")), "_mask": _bits(F.col("rule"))})
    )
    passed = possible.join(F.broadcast(bloom_filter(listed, "rule")), "block").where(
        F.col("bits").bitwiseAND(F.col("_mask")) == F.col("_mask")
    )
    rank = F.struct(F.length("rule"), F.col("host_length"), F.col("verdict"))
    decided = (
        passed.join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("_hit"))
    )
    return (
        parsed.drop("rule", "verdict")
        .join(decided, ["host", "path"], "left")
        .withColumns({"rule": F.col("_hit.rule"), "verdict": F.coalesce("_hit.verdict", F.lit("allow"))})
        .drop("_hit")
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
