"""Allow and block rules for urls, found by a sorted sweep over host and path keys.

A rule names a host and the start of a path; it fits that host and its subdomains. A
key is the host's labels in reverse order followed by the path, so that the urls
under a rule lie between the rule's key and the key's last continuation. A url is
entered once for each parent host that has rules. Rules and urls are then read in key
order, and a rule that ends hands over to the rule around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARES = 32             # parts into which the urls of each host are dealt, at least
SHARE_URLS = 200_000    # urls of a host in each part, at most about


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    labels = F.reverse(F.split(host, "\\."))
    return F.concat(F.array_join(labels, ","), F.lit(")"), path).cast("binary")


def _boundaries(rules: DataFrame) -> DataFrame:
    """Two rows per rule: where it begins to hold, and where the rule around it takes over."""
    begins = F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.struct(
        n.alias("size"), F.substring(F.col("path"), F.lit(1), n).alias("start"))))
    inner = rules.select("host", "path", begins.alias("part")).where(F.col("part.size") < F.length("path"))
    outer = rules.select(F.col("host").alias("outer_host"), F.col("path").alias("outer_path"), F.col("active").alias("outer"))
    around = (inner.join(outer, (F.col("host") == F.col("outer_host")) & (F.col("part.start") == F.col("outer_path")))
              .groupBy("host", "path").agg(F.max_by("outer", "part.size").alias("outer")))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    nested = rules.join(around, ["host", "path"], "left")
    key = _key(F.col("host"), F.col("path"))
    return nested.select("host", F.explode(F.array(
        F.struct(key.alias("key"), F.lit(1).alias("turn"), F.col("active").alias("active")),
        # No text holds the byte FF, so this key follows every continuation of the rule's. Inner rules end first.
        F.struct(F.concat(key, F.unhex(F.lit("FF"))).alias("key"), F.lit(0).alias("turn"),
                 F.coalesce("outer", none).alias("active")))).alias("edge")).select("host", "edge.*")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", otherwise: str = "allow") -> DataFrame:
    """Find the longest of ``rules`` (host, path, verdict) that fits each url of ``pages``.

    Returns (id, host, path, rule, verdict), one row per row of ``pages``. ``rule`` is
    the rule's host and path, null where none fits, and then the verdict is
    ``otherwise``. The longest rule has the most characters; of equally long ones the one
    with the longer host. Of rules that repeat host and path, ``block`` goes before
    ``allow``. A null url, or one without ``://``, has an empty host and path and fits no
    rule. Other columns are ignored.
    """
    clean = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("host is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("active", F.struct(F.concat("host", "path").alias("rule"), "verdict")))
    clean = saved(clean)
    depth = clean.agg(F.max(F.size(F.split("host", "\\.")))).first()[0] or 0
    urls = (pages.select(F.col(id_column).alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .groupBy("id", "host", "path").agg(F.count("*").alias("copies")))
    urls = saved(urls)
    labels = F.size(F.split("host", "\\."))
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.least(labels, F.lit(depth)), F.lit(1))),
                          lambda n: F.array_join(F.slice(F.split("host", "\\."), -n, n), "."))
    entered = (urls.select("id", F.col("host").alias("own_host"), "path", F.explode(parents).alias("host"))
               .join(clean.select("host").distinct(), "host", "left_semi"))
    # Each of these hosts has millions of urls, so they are few enough to broadcast.
    large = F.broadcast(saved(entered.groupBy("host").agg(F.ceil(F.count("*") / SHARE_URLS).cast("int").alias("shares"))
                              .where(F.col("shares") > SHARES)))
    shares = F.coalesce("shares", F.lit(SHARES))
    share = F.pmod(F.xxhash64("id", "own_host", "path"), shares).cast("int")
    points = entered.join(large, "host", "left").select("host", share.alias("share"), _key(F.col("host"), F.col("path")).alias("key"),
                            F.lit(2).alias("turn"), F.lit(None).cast(clean.schema["active"].dataType).alias("active"),
                            "id", "own_host", "path")
    edges = (_boundaries(clean).join(large, "host", "left")
             .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares"))
    sweep = Window.partitionBy("host", "share").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = (points.unionByName(edges, allowMissingColumns=True)
             .withColumn("active", F.last("active", ignorenulls=True).over(sweep))
             .where("turn = 2 and active.rule is not null"))
    longest = F.struct(F.length("active.rule").alias("size"), F.length("host").alias("host_size"), "active")
    base = urls.select("id", "host", "path", "copies", F.lit(None).cast("struct<size:int,host_size:int,active:struct<rule:string,verdict:string>>").alias("found"))
    fits = swept.select("id", F.col("own_host").alias("host"), "path", F.lit(0).cast("long").alias("copies"), longest.alias("found"))
    best = base.unionByName(fits).groupBy("id", "host", "path").agg(F.sum("copies").alias("copies"), F.max("found").alias("found"))
    return (best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias(id_column), "host", "path", F.col("found.active.rule").alias("rule"),
                    F.coalesce("found.active.verdict", F.lit(otherwise)).alias("verdict")))
