"""Allow and block rules for web addresses, matched by hashed host and path expressions.

A rule names a host and the start of a path.  It covers the host and all its
subdomains.  Each address is expanded into the (host suffix, path prefix)
expressions that a rule could name; these meet the rules on a short hash, the
full digest confirms them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty if it is null or has no ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block).  The longest fitting rule wins, then the one
    with the longer host, then block over allow.  Without a rule, ``rule`` is null and the verdict is
    ``default``.  Columns of these names are replaced; rules with a null part are left out.

    Only the distinct lengths of the rules' hosts and paths come to the driver.
    """
    rules = rules.select("host", "path", "verdict").dropna().withColumn("host", F.translate("host", _CAPITALS, _CAPITALS.lower()))
    shapes = [tuple(r) for r in rules.select(F.length("host").alias("h"), F.length("path").alias("p")).distinct().collect()]
    host, path = host_and_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    if not shapes:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    lengths = F.array(*(F.struct(F.lit(h).alias("h"), F.lit(p).alias("p")) for h, p in sorted(shapes)))

    def fits(s: Column) -> Column:
        whole = s.h == F.length("host")
        suffix = (s.h < F.length("host")) & (F.col("host").substr(F.length("host") - s.h, F.lit(1)) == ".")
        return (F.length("host") > 0) & (whole | suffix) & (s.p <= F.length("path"))

    expressions = (pages.select("host", "path").distinct()
                   .select("host", "path", F.explode(F.filter(lengths, fits)).alias("s"))
                   .select("host", "path", _digest(F.expr("right(host, s.h)"), F.expr("left(path, s.p)")).alias("full")))
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_full"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("block"), F.concat("host", "path").alias("rule"),
                 F.col("verdict").alias("verdict")).alias("found"))
    short = F.substring("full", 1, 8)
    best = (expressions.withColumn("short", short)
            .join(known.withColumn("short", F.substring("rule_full", 1, 8)), "short")
            .where("full = rule_full").groupBy("host", "path").agg(F.max("found").alias("found")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*(pages[c] for c in pages.columns), F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))
