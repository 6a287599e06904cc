"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path and holds for the host and
all its subdomains.  Written with its host reversed (``com.example/en/``), a
rule is a prefix, and all keys with that prefix form one interval of the
sorted order.  A sweep through each host's sorted paths and rules carries
the stack of nested rules that are open at that point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.sources.tables import read_table

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
# Parts that the paths of one host are dealt over; each gets a copy of the host's rules.
PARTS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules as rows: ``verdict, rule``."""
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at its start: ``level, start, stack``.

    ``level`` is the reversed host and ``start`` the path prefix.  The rules
    that enclose a rule are those whose prefix it begins with, so an equal
    join on all beginnings of its path finds them.  The stack goes from the
    outermost to the innermost, the rule itself.
    """
    keyed = (rules.dropna().dropDuplicates(["rule"])
             .withColumn("slash", F.instr("rule", "/"))
             .withColumn("slash", F.when(F.col("slash") > 0, F.col("slash")).otherwise(F.length("rule") + 1))
             .select("verdict", "rule",
                     reversed_host(F.translate(F.expr("substring(rule, 1, slash - 1)"), _UPPER, _LOWER)).alias("level"),
                     F.expr("substring(rule, slash)").alias("start")))
    inner = keyed.select("level", "start", F.explode(F.expr(
        "transform(sequence(0, length(start)), n -> substring(start, 1, n))")).alias("outer"))
    outer = keyed.select("level", F.col("start").alias("outer"),
                         F.struct(F.length("start").alias("reach"), "start", "rule", "verdict").alias("open"))
    return (inner.join(outer, ["level", "outer"]).groupBy("level", "start")
            .agg(F.sort_array(F.collect_set("open")).alias("stack")))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url",
                id_col: str = "page_id") -> DataFrame:
    """Judge every URL: ``id_col, host, path, rule, verdict``.

    Of all rules that fit, the longest decides; among equally long ones the
    one with the longer host.  Without a rule, ``rule`` is null and the
    verdict is ``default``.  A null URL or one without ``://`` has an empty
    host and path.  Rules with nulls are ignored, and of rules with the same
    text one is used.  Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    stacks = rule_stacks(rules)
    # A key for the host and each of its parent domains: a rule's interval lies within one of them.
    points = (urls.select("host", "path").distinct()
              .withColumn("labels", F.split(reversed_host(F.col("host")), r"\."))
              .select("host", "path", F.explode(F.expr(
                  "transform(sequence(1, size(labels)), n -> array_join(slice(labels, 1, n), '.'))")).alias("level"))
              .join(stacks.select("level").distinct(), "level", "left_semi")
              .withColumn("part", F.pmod(F.xxhash64("host", "path"), F.lit(PARTS)).cast("int")))
    opened = (stacks.select("level", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
                            F.col("start").alias("path"), "stack"))
    sweep = (Window.partitionBy("level", "part").orderBy("path", F.col("host").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # At a rule's start its stack replaces the last one; of that stack, the rules that the path begins with are open.
    fitting = (points.unionByName(opened, allowMissingColumns=True)
               .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
               .filter("host is not null")
               .withColumn("open", F.expr("try_element_at(filter(stack, r -> startswith(path, r.start)), -1)"))
               .filter("open is not null")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("open.rule").alias("reach"), F.length("level").alias("host_reach"),
                                   "open.rule", "open.verdict")).alias("best")))
    return (urls.join(fitting, ["host", "path"], "left")
            .select(F.col("id").alias(id_col), "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that decides it and the verdict."""
    return filter_urls(read_table(spark, folder, "pages"), rule_table(spark, RULES))
