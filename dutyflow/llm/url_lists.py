"""Judges page captures against the block lists that were in force when each page was fetched.

A list is a history of dated entries: a domain was added to it or taken off. The history becomes
validity intervals, and each capture is joined with the intervals that hold at its fetch time, for its
host and every domain above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyflow.llm.columns import with_row


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\\\s]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.+$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and the domains above it, as in ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, valid_from, valid_to) for entries (list, domain, listed_at, listed).

    An entry holds from its date until the next one for that domain and list; the last has no end. Of
    entries with one date, one that lists the domain wins. Entries with a null field are left out."""
    known = entries.select("list", F.lower("domain").alias("domain"), "listed_at", "listed").dropna()
    dated = known.groupBy("domain", "list", "listed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("listed_at").over(Window.partitionBy("domain", "list").orderBy("listed_at"))
    return dated.withColumn("valid_to", following).where("listed").select(
        "domain", "list", F.col("listed_at").alias("valid_from"), "valid_to"
    )


def match_lists(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked_by``: the sorted names of the lists that held the host, or a domain
    above it, when the page was fetched. An entry holds from its own date on, up to but not including
    that of the next.

    All rows and columns stay; one named ``blocked_by`` is replaced. A null address or time, or an
    address without a host, matches nothing.

    Histories are first gathered per host, from the distinct hosts, so each capture meets one row and a
    host with very many captures can be split by adaptive execution."""
    rows = with_row(captures.drop("blocked_by"), host=host_of(F.col(url)), at=F.col(fetched_at))
    hosts = rows.select("host").distinct().where("host IS NOT NULL")
    named = hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
    histories = (
        named.join(validity_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("history"))
    )
    held = F.filter(
        "history",
        lambda x: (x["valid_from"] <= F.col("at")) & (x["valid_to"].isNull() | (F.col("at") < x["valid_to"])),
    )
    names = F.array_sort(F.array_distinct(F.transform(held, lambda x: x["list"])))
    return rows.join(histories, "host", "left").select(
        "row.*", F.coalesce(names, F.array().cast("array<string>")).alias("blocked_by")
    )


def drop_blocked(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures that no list blocked when they were fetched."""
    return match_lists(captures, entries, url, fetched_at).where(F.size("blocked_by") == 0).drop("blocked_by")
