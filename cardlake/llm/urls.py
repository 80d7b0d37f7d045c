"""URL rules, found through a blocked Bloom filter and an exact join.

A rule is a host and the start of a path. It fits its host and all subdomains of
it. Every URL asks for each rule that could fit it: its host without its first
labels, with each start of its path that is as long as some rule's. A blocked Bloom
filter, one row of 256 bits per block, passes the requests that may be listed; a
hash join with the rules removes the false positives, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tables import free_name
from cardlake.sources.tables import read_table

#: The filter has about so many rules per block of 4 x 64 bits, for some 1 % of false hits.
RULES_PER_BLOCK = 20
#: A filter of up to so many blocks (40 MB) is sent to every task; a larger one is joined by a shuffle.
BROADCAST_BLOCKS = 1 << 20
#: The verdict on a URL that no rule fits.
UNLISTED = "allow"

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _bits(key: str, blocks: int) -> list[Column]:
    """The block of a key, and the bit it sets in each of the block's four words."""
    masks = [
        F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}, 'bits'), {6 * word}) & 63))").alias(f"mask{word}")
        for word in range(4)
    ]
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *masks]


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has the columns host, path and verdict. A URL gets the longest rule
    that fits it, as host and path in one string, and its verdict; on equal length
    the rule with the longer host counts, then ``block``. Without a fitting rule,
    NULL URLs included, rule is NULL and the verdict ``allow``. Existing columns of
    these names are replaced.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.concat("host", "path").alias("rule"), "host", "path", "verdict"
    )
    shape = listed.agg(
        F.count("*"), F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    blocks = max(1, -(-shape[0] // RULES_PER_BLOCK))
    words = [F.bit_or(f"mask{w}").alias(f"word{w}") for w in range(4)]
    bloom = listed.select(*_bits("rule", blocks)).groupBy("block").agg(*words)
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)

    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = free_name(pages, "row")
    rows = pages.withColumn(row, F.xxhash64(*pages.columns)).select(
        *kept, row, host.alias("host"), path.alias("path")
    )
    counts = F.array(*map(F.lit, shape[1])).cast("array<int>")
    lengths = F.array(*map(F.lit, shape[2])).cast("array<int>")
    fitting = (
        rows.select(row, "host", "path", F.explode(counts).alias("labels"))
        .where(F.size(F.split("host", r"\.")) >= F.col("labels"))
        .select(row, "host", "path", "labels", F.explode(lengths).alias("start"))
        .where(F.length("path") >= F.col("start"))
        .withColumn("rule", F.expr("concat(substring_index(host, '.', -labels), substring(path, 1, start))"))
    )
    possible = fitting.select(row, "host", "path", "rule", *_bits("rule", blocks)).join(bloom, "block")
    for word in range(4):
        possible = possible.where(F.col(f"word{word}").bitwiseAND(F.col(f"mask{word}")) != 0)
    exact = listed.select("rule", F.length("host").alias("host_length"), "verdict")
    found = (
        possible.select(row, "host", "path", "rule").join(exact, "rule")
        .groupBy(row, "host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best"))
    )
    return rows.join(found, [row, "host", "path"], "left").select(
        *kept, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site rules on every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
