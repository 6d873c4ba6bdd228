"""Evaluates web captures against allow and block lists as they stood when each page was fetched.

List entries are dated. An entry holds until the next one for the same pattern,
so a page keeps the verdict of its own time however the lists change later.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What an entry does from its date on; "remove" ends an earlier entry.
ACTIONS = ("block", "allow", "remove")


def intervals(entries: DataFrame) -> DataFrame:
    """pattern, action, valid_from and valid_to (null: still valid) of dated ``entries``.

    ``entries`` has pattern, action and since. A pattern is a host, which covers
    its subdomains, or a host and a path, which covers what lies below. Case
    and a closing slash do not count in the host. Of entries for one pattern
    and time, block goes before allow, and allow before remove. Entries with a
    null or an unknown action are left out.
    """
    host = F.lower(F.regexp_extract("pattern", r"^\s*([^/\s]+)", 1))
    path = F.rtrim(F.regexp_extract("pattern", r"^\s*[^/\s]+(/\S*)?", 1), F.lit("/"))
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    dated = (entries.where(F.col("since").isNotNull() & F.col("action").isin(*ACTIONS) & (host != ""))
             .select(F.concat(host, path).alias("pattern"), F.col("since").alias("valid_from"), rank.alias("rank"))
             .groupBy("pattern", "valid_from").agg(F.min("rank").alias("rank")))
    by_time = Window.partitionBy("pattern").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.lead("valid_from").over(by_time))
            .withColumn("action", F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("rank").cast("int")))
            .where("action <> 'remove'").select("pattern", "action", "valid_from", "valid_to"))


def evaluate(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The verdict on every row of ``captures`` (page_id, url, fetched_at).

    Returns page_id, url, fetched_at, ``blocked``, and the ``pattern`` that
    decided with its ``listed_since`` (null if none was active). Of the entries
    active at the fetch time the longest pattern decides, so an allowed path
    can lie in a blocked host. Captures without a host or a time match nothing
    and are not blocked. Repeated rows are judged alike and all returned.
    """
    own = captures.select("page_id", "url", "fetched_at")
    parts = own.select("url", "fetched_at").distinct().select(
        "url", "fetched_at",
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)).alias("host"),
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1).alias("path"))
    # Every pattern that covers the address: the host and its parents, and the host with each leading part of the path.
    keyed = (parts.where("host <> '' and fetched_at is not null")
             .withColumn("labels", F.split("host", r"\.")).withColumn("steps", F.split(F.trim(F.col("path"), F.lit("/")), "/"))
             .select("url", "fetched_at", F.explode(F.array_distinct(F.concat(
                 F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))"),
                 F.expr("transform(sequence(1, size(steps)), i -> rtrim('/', host || '/' || array_join(slice(steps, 1, i), '/')))"))
             )).alias("pattern")))
    active = (keyed.join(intervals(entries), "pattern")
              .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
              .groupBy("url", "fetched_at")
              .agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "action", "valid_from")).alias("m")))
    return (own.join(active, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.coalesce(F.col("m.action") == "block", F.lit(False)).alias("blocked"),
                    F.col("m.pattern").alias("pattern"), F.col("m.valid_from").alias("listed_since")))
