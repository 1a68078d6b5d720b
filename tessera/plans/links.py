"""Jobs that follow links and redirects between crawled pages."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tessera.functions.urls import canonical_url, resolve_url, url_host
from tessera.operators.rows import newest_per_key
from tessera.plans.crawl import blocklist_patterns, fetches, latest_pages, match_blocklist
from tessera.session import materialize, run_dir


class _Anchors(HTMLParser):
    """Collects the link targets of ``<a>`` elements; comments, scripts and styles hold none."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found += [value.strip() for name, value in attrs if name == "href" and value is not None][:1]


@udtf(returnType="href string", useArrow=True)
class page_links:
    """Table function: one row per distinct link target of an HTML body, as written there."""

    def eval(self, body: str) -> Iterator[tuple[str]]:
        if body is None:
            return
        page = _Anchors()
        page.feed(body)
        page.close()
        yield from ((href,) for href in dict.fromkeys(page.found))


def links_of(pages: DataFrame) -> DataFrame:
    """``canonical_url, host`` of each page with the ``target`` of each of its links to a web address."""
    linked = pages.select("canonical_url", "host", "url", "body").lateralJoin(page_links(F.col("body").outer()))
    return linked.select("canonical_url", "host", canonical_url(resolve_url(F.col("url"), F.col("href"))).alias("target")).where("target IS NOT NULL")


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that the latest crawled pages link to and no crawl has requested, without hosts
    that are on the blocklist now; written as the work list of the next crawl."""
    crawled = fetches(spark, data_dir)
    # Counted by linking host first, so that a target that every page links to is no hot key.
    by_host = links_of(latest_pages(crawled)).distinct().groupBy("target", "host").agg(F.count("*").alias("pages"))
    targets = by_host.groupBy(F.col("target").alias("canonical_url")).agg(F.sum("pages").alias("linking_pages"), F.count("*").alias("linking_hosts"))
    new = targets.join(crawled.select("canonical_url").distinct(), "canonical_url", "left_anti").withColumn("host", url_host(F.col("canonical_url")))
    listed = match_blocklist(new.select("host").distinct(), blocklist_patterns(spark, data_dir).where("removed_at IS NULL")).select("host").distinct()
    frontier = new.join(listed, "host", "left_anti").select("canonical_url", "host", "linking_pages", "linking_hosts")
    out = run_dir(spark, "crawl_frontier")
    frontier.write.parquet(out)
    return spark.read.schema(frontier.schema).parquet(out)


def follow(steps: DataFrame) -> DataFrame:
    """Where chains of ``source -> target`` steps end: ``source, end, hops``; null if in a loop.

    Each source has one target.  Every round doubles the number of steps that a row has
    taken, so the longest chain takes logarithmically many rounds.  A row that has taken
    more steps than there are sources, and has not arrived, runs in a loop.
    """
    rows = materialize(steps.select("source", F.col("target").alias("end"), F.lit(1).cast("long").alias("hops"), F.lit(False).alias("arrived")))
    sources, taken = rows.count(), 1
    while taken <= sources and not rows.where("NOT arrived").isEmpty():
        further = rows.select(F.col("source").alias("end"), F.col("end").alias("next"), F.col("hops").alias("more"), F.col("arrived").alias("done"))
        moved = rows.where("NOT arrived").join(further, "end", "left").select(
            "source", F.coalesce("next", "end").alias("end"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.coalesce("done", F.lit(True)).alias("arrived"))
        rows, taken = materialize(rows.where("arrived").unionByName(moved)), 2 * taken
    return rows.select("source", F.when(F.col("arrived"), F.col("end")).alias("end"), F.when(F.col("arrived"), F.col("hops")).alias("hops"))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final address of every page whose newest answer is a redirect to another page."""
    answered = fetches(spark, data_dir).where(F.col("http_status").isNotNull()).select("canonical_url", "url", "http_status", "redirect_url", "fetched_at", "fetch_id")
    newest = newest_per_key(answered, ["canonical_url"], ["fetched_at", "fetch_id"])
    target = F.when(F.col("http_status").between(300, 399), canonical_url(resolve_url(F.col("url"), F.col("redirect_url"))))
    pages = materialize(newest.select("canonical_url", "http_status", target.alias("target")))
    ends = follow(pages.where("target != canonical_url").select(F.col("canonical_url").alias("source"), "target"))
    status = pages.select(F.col("canonical_url").alias("end"), F.col("http_status").alias("final_status"))
    return ends.join(status, "end", "left").select(
        F.col("source").alias("canonical_url"), F.col("end").alias("final_url"), F.col("hops").cast("int").alias("hops"), "final_status",
        F.col("end").isNull().alias("is_loop"))
