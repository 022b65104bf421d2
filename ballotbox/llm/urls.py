"""Allow and block lists for URLs, by a sort-merge range join.

A rule names a host and a path. It fits that host and all its subdomains when
the URL's path starts with the rule's. Hosts are written with their labels
reversed (``com.example.www``), so a rule's host and path become the prefix of
a key, and a prefix is an interval of the sorted keys. One sorted sweep over
rules and URLs finds, for each URL, the last rule that began before it; that
rule brings the stack of rules whose intervals are still open there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.llm.tables import saved

#: Parts of the sweep for each shuffle partition; more even out the partitions.
PARTS_PER_PARTITION = 8
#: Rules in a block of sorted keys, unless that makes more than so many blocks.
RULES_PER_BLOCK, MOST_BLOCKS = 1024, 500


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty for null or no ``://``."""
    rest = F.substring_index(F.regexp_replace(_after_scheme(url), r"[?#]", "/"), "/", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path up to ``?``, ``#`` or the end; empty for null or no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule: its key, and the stack of all rules open at that key, itself included.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule given twice counts
    once (``block`` before ``allow``); rules with a null host, path or verdict are left out.
    """
    keyed = (
        rules.select("host", "path", "verdict").dropna()
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _key(F.reverse(F.split("host", r"\.")), F.col("path")))
        .withColumn("found", F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"), "key", F.concat("host", "path").alias("rule"), "verdict"))
    )
    opened = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("prefix"))
    outer = keyed.select(F.col("key").alias("prefix"), "found")
    return opened.join(outer, "prefix").groupBy("key").agg(F.sort_array(F.collect_list("found"), asc=False).alias("stack"))


def block_borders(stacks: DataFrame) -> list[str]:
    """Keys of rules that cut the sorted rules into blocks, at most about :data:`MOST_BLOCKS`.

    A hash of the key picks them, so blocks are of similar size. Every block but the
    first begins with a rule, whose stack has all rules that are open at the border.
    """
    every = max(RULES_PER_BLOCK, stacks.count() // MOST_BLOCKS)
    return sorted(row.key for row in stacks.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").collect())


def block_of(key: Column, borders: list[str]) -> Column:
    """Number of borders at or before ``key``, by bisection."""
    if not borders:
        return F.lit(0)
    listed = F.array(*map(F.lit, borders))
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(len(borders).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= key, at + step).otherwise(at))


def _points(pages: DataFrame, borders: list[str]) -> DataFrame:
    """A row for each URL and each of its host's parents, with its key and the key's block."""
    labels, path = F.reverse(F.split(url_host(F.col("url")), r"\.")), url_path(F.col("url"))
    keys = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), path))
    return pages.select("*", F.posexplode(keys).alias("part", "key")).withColumn("block", block_of(F.col("key"), borders))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for every row of ``pages``.

    Returns the id, ``host``, ``path``, ``rule`` (host and path joined; null
    when none fits) and ``verdict`` (``default`` when none fits). Of rules of equal
    length the one with the longer host wins. Null URLs and those without
    ``://`` have an empty host and fit no rule; repeated rows are each judged.
    Other columns of ``pages`` are not read.

    Rules and URLs meet in blocks of the sorted keys. A block is split by a hash
    of the URL into as many parts as its share of all URLs asks for, and only
    its own rules are copied to them, so one host may hold most rows.
    """
    given = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    stacks = saved(rule_stacks(rules), "url-rules")
    borders = block_borders(stacks)
    sizes = dict(map(tuple, _points(given, borders).groupBy("block").count().collect()))  # a row for each block
    each = max(sum(sizes.values()) / (PARTS_PER_PARTITION * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 1)
    parts = F.get(F.array(*(F.lit(math.ceil(max(sizes.get(block, 0), 1) / each)) for block in range(len(borders) + 1))), F.col("block"))
    points = _points(given.groupBy("id", "url").agg(F.count("*").alias("rows")), borders)
    swept = (
        stacks.withColumn("block", block_of(F.col("key"), borders))
        .withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), parts - F.lit(1).cast("long"))))
        .unionByName(points.withColumn("split", F.pmod(F.xxhash64("id", "url"), parts.cast("long"))), allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(Window.partitionBy("block", "split").orderBy("key", F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("part").isNotNull())
    )
    # The stack was complete where its rule began; the sweep may have passed the end of some since.
    fitting = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["key"]))
    return (
        swept.withColumn("best", F.get(fitting, F.lit(0)))
        .groupBy("id", "url", "rows").agg(F.max("best").alias("best"))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select(F.col("id").alias(id_column), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
