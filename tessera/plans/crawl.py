"""Crawl jobs over ``crawl_fetches`` and ``host_blocklist``.

URLs are canonicalized with JVM expressions (``tessera.functions.urls``).
Blocklist matching never compares every host with every pattern: each host is
expanded into its few parent domains, and exact and wildcard patterns become
equi-joins on host and on parent domain, which Spark broadcasts while the pattern
table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.html import extract_page
from tessera.functions.text import is_blank
from tessera.functions.urls import canonical_url, link_hosts, url_host, without_port
from tessera.operators.changelog import ChangeLogTable
from tessera.operators.rows import newest_per_key
from tessera.session import job_dir, materialize, run_dir
from tessera.sources import load


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """crawl_fetches with canonical_url and host."""
    return (load(spark, data_dir, "crawl_fetches")
            .withColumn("canonical_url", canonical_url(F.col("url")))
            .withColumn("host", url_host(F.col("url"))))


def body_bytes(body: Column) -> Column:
    return F.coalesce(F.octet_length(body), F.lit(0)).cast("long")


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw URL with its canonical form and host."""
    urls = load(spark, data_dir, "crawl_fetches").select("url").distinct()
    return urls.select("url", canonical_url(F.col("url")).alias("canonical_url"),
                       url_host(F.col("url")).alias("host"))


def distinct_urls_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, successful fetches, distinct pages and hosts per crawl."""
    f = fetches(spark, data_dir)
    ok = F.col("http_status") == 200
    return (f.groupBy("crawl_id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.coalesce(ok, F.lit(False))).alias("ok_fetches"),
                 F.count_distinct("canonical_url").alias("distinct_urls"),
                 F.count_distinct(F.when(ok, F.col("canonical_url"))).alias("distinct_ok_urls"),
                 F.count_distinct("host").alias("distinct_hosts")))


def top_hosts_by_bytes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most successful body bytes (a global top-k: each
    partition keeps its own top k before the final merge)."""
    f = fetches(spark, data_dir).where(F.col("http_status") == 200)
    per_host = f.groupBy("host").agg(F.sum(body_bytes(F.col("body"))).alias("bytes"),
                                     F.count(F.lit(1)).alias("fetches"))
    top = per_host.orderBy(F.desc("bytes"), F.asc("host")).limit(k)
    w = Window.orderBy(F.desc("bytes"), F.asc("host"))
    return top.select(F.row_number().over(w).alias("rank"), "host",
                      F.col("bytes").cast("long"), "fetches")


def urls_new_in_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched successfully in the latest crawl and in no earlier one."""
    f = fetches(spark, data_dir)
    latest = f.select(F.max("crawl_id")).scalar()
    ok = f.where(F.col("http_status") == 200)
    is_latest = F.col("crawl_id") == latest
    return (ok.groupBy("canonical_url")
            .agg(F.first("host").alias("host"),
                 F.max(F.when(is_latest, 1).otherwise(0)).alias("in_latest"),
                 F.max(F.when(is_latest, 0).otherwise(1)).alias("in_other"),
                 F.min(F.when(is_latest, F.col("fetched_at"))).alias("first_fetched_at"))
            .where((F.col("in_latest") == 1) & (F.col("in_other") == 0))
            .select("canonical_url", "host", "first_fetched_at"))


def urls_in_all_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched successfully in every crawl of the table."""
    f = fetches(spark, data_dir)
    n_crawls = f.select(F.count_distinct("crawl_id")).scalar()
    return (f.where(F.col("http_status") == 200).groupBy("canonical_url")
            .agg(F.first("host").alias("host"), F.count(F.lit(1)).alias("ok_fetches"),
                 F.count_distinct("crawl_id").alias("crawls"))
            .where(F.col("crawls") == n_crawls)
            .select("canonical_url", "host", "ok_fetches"))


def fetch_headers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per header of every fetch, with trimmed lower-case names."""
    f = load(spark, data_dir, "crawl_fetches").select("fetch_id", "headers")
    return (f.select("fetch_id", F.posexplode("headers").alias("position", "h"))
            .select("fetch_id", F.col("position").cast("int"),
                    F.lower(F.trim(F.col("h.name"))).alias("name"), F.col("h.value").alias("value")))


def _last_header(headers: Column, name: str) -> Column:
    found = F.filter(headers, lambda h: F.lower(F.trim(h["name"])) == name)
    return F.when(F.size(found) > 0, F.element_at(found, -1)["value"])


def whole_number(v: Column) -> Column:
    """A header value as a whole number, null when it is not one."""
    return F.when(F.trim(v).rlike("^[+-]?[0-9]+$"), F.trim(v).try_cast("bigint"))


def calendar_time(seconds: Column) -> Column:
    """Seconds since 1970 as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(-62135596800, 253402300799), seconds))


def header_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of selected headers per fetch (last occurrence wins)."""
    f = load(spark, data_dir, "crawl_fetches").select("fetch_id", "headers")
    h = F.col("headers")
    return f.select(
        "fetch_id",
        whole_number(_last_header(h, "content-length")).alias("content_length"),
        calendar_time(whole_number(_last_header(h, "last-modified"))).alias("last_modified"),
        F.size(F.filter(h, lambda x: F.lower(F.trim(x["name"])) == "set-cookie")).cast("int").alias("n_cookies"),
        _last_header(h, "server").alias("server"))


def fetch_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and body bytes per crawl and status class, with subtotals (rollup)."""
    f = load(spark, data_dir, "crawl_fetches")
    cls = F.when(F.col("http_status").isNull(), "failed") \
        .otherwise(F.concat((F.floor(F.col("http_status") / 100)).cast("string"), F.lit("xx")))
    staged = f.select("crawl_id", cls.alias("status_class"), body_bytes(F.col("body")).alias("b"))
    return (staged.rollup("crawl_id", "status_class")
            .agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("fetches"),
                 F.sum("b").cast("long").alias("bytes"))
            .select("crawl_id", "status_class",
                    F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2).alias("level"),
                    "fetches", "bytes"))


def recrawl_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next fetch of the same canonical page, gap and status change."""
    f = fetches(spark, data_dir).select("fetch_id", "canonical_url", "fetched_at", "http_status")
    w = Window.partitionBy("canonical_url").orderBy("fetched_at", "fetch_id")
    prev_at = F.lag("fetched_at").over(w)
    return f.select(
        "fetch_id", "canonical_url",
        F.lag("fetch_id").over(w).alias("prev_fetch_id"),
        F.lead("fetch_id").over(w).alias("next_fetch_id"),
        (F.unix_micros("fetched_at") - F.unix_micros(prev_at)).alias("gap_us"),
        F.when(F.lag("fetch_id").over(w).isNull(), F.lit(None).cast("boolean"))
         .otherwise(~F.col("http_status").eqNullSafe(F.lag("http_status").over(w))).alias("status_changed"))


def heavy_hitter_hosts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts taking more than ``share`` of all fetches.

    One pass of per-host counting with map-side combining: each partition
    emits one partial count per host it saw, so the shuffle carries at most
    (hosts x partitions) rows and the counts are exact."""
    f = fetches(spark, data_dir).select("host")
    total = f.select(F.count(F.lit(1))).scalar()
    return (f.groupBy("host").agg(F.count(F.lit(1)).alias("fetches_approx"))
            .where(F.col("fetches_approx") > total * F.lit(share)))


# ---------------------------------------------------------------- blocklist

def blocklist_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist rows with the pattern trimmed, lower-cased and without trailing dot;
    ``domain`` is set for wildcard rows ('*.d' -> 'd'), ``exact`` for plain ones."""
    b = load(spark, data_dir, "host_blocklist")
    p = F.regexp_replace(F.lower(F.regexp_replace("pattern", r"(?U)^\s+|\s+$", "")), r"\.$", "")
    staged = b.select(p.alias("pattern"), "category", "added_at", "removed_at")
    wild = F.col("pattern").startswith("*.")
    return staged.select("*", F.when(wild, F.substring("pattern", 3, 1 << 20)).alias("domain"),
                         F.when(~wild, F.col("pattern")).alias("exact"))


def parent_domains(host: Column) -> Column:
    """Every proper parent domain of a host: a.b.c -> [b.c, c]."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.when(n > 1, F.transform(F.sequence(F.lit(2), n), lambda i: F.array_join(F.slice(labels, i, n), ".")))\
        .otherwise(F.array().cast("array<string>"))


def match_blocklist(hosts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rows of ``hosts`` (with column host) joined to every matching pattern row."""
    exact = hosts.join(patterns.where(F.col("exact").isNotNull()), F.col("host") == F.col("exact"))
    expanded = hosts.withColumn("__parent", F.explode(parent_domains(F.col("host"))))
    wild = expanded.join(patterns.where(F.col("domain").isNotNull()), F.col("__parent") == F.col("domain")) \
        .drop("__parent")
    return exact.unionByName(wild)


def blocklist_suffix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled host with each blocklist pattern it matches, dates ignored."""
    hosts = fetches(spark, data_dir).select("host").distinct()
    m = match_blocklist(hosts, blocklist_patterns(spark, data_dir))
    return m.select("host", "pattern", "category").distinct()


def blocklisted_fetches(f: DataFrame, patterns: DataFrame) -> DataFrame:
    """fetch_id, host, fetched_at, patterns, categories for fetches of ``f`` whose host
    matched a blocklist row in force at fetch time (added_at <= t < removed_at)."""
    m = match_blocklist(f.select("fetch_id", "host", "fetched_at"), patterns)
    live = m.where((F.col("added_at") <= F.col("fetched_at")) &
                   (F.col("removed_at").isNull() | (F.col("fetched_at") < F.col("removed_at"))))
    return (live.groupBy("fetch_id", "host", "fetched_at")
            .agg(F.sort_array(F.collect_set("pattern")).alias("patterns"),
                 F.sort_array(F.collect_set("category")).alias("categories")))


def blocklisted_at_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose host was blocklisted at the moment of fetching."""
    return blocklisted_fetches(fetches(spark, data_dir), blocklist_patterns(spark, data_dir))


# ---------------------------------------------------------------- pages

def eligible(f: DataFrame) -> Column:
    return ((F.col("http_status") == 200) & F.lower(F.col("content_type")).startswith("text/html") &
            ~is_blank(F.col("body")))


def latest_pages(f: DataFrame) -> DataFrame:
    """Latest eligible HTML fetch per canonical URL."""
    ok = f.where(F.coalesce(eligible(f), F.lit(False)))
    return newest_per_key(ok, ["canonical_url"], ["fetched_at", "fetch_id"])


def crawl_to_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text record per canonical page from its latest eligible fetch, blocklisted
    hosts excluded; writes the records and a count of fetches dropped per reason."""
    # the raw table is scanned twice (pages, drop report) rather than copied:
    # the report branch reads only status, type and body columns
    f = fetches(spark, data_dir)
    pages = latest_pages(f)
    blocked = blocklisted_fetches(pages, blocklist_patterns(spark, data_dir)).select("fetch_id")
    kept = pages.join(blocked, "fetch_id", "left_anti")
    records = kept.select("canonical_url", "host", "fetch_id", "crawl_id", "fetched_at",
                          extract_page(F.col("body")).alias("p")) \
        .select("canonical_url", "host", "fetch_id", "crawl_id", "fetched_at", "p.lang", "p.title", "p.text")
    out = run_dir(spark, "crawl_to_text_records")
    records.write.parquet(f"{out}/records")
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "status")
              .when(~F.coalesce(F.lower("content_type").startswith("text/html"), F.lit(False)), "not_html")
              .when(is_blank(F.col("body")), "empty_body"))
    written = spark.read.parquet(f"{out}/records")
    dropped = (f.select("fetch_id", "http_status", "content_type", "body")
               .withColumn("reason", reason)
               .join(written.select("fetch_id", F.lit(True).alias("kept")), "fetch_id", "left")
               .join(blocked.select("fetch_id", F.lit(True).alias("blocked")), "fetch_id", "left")
               .withColumn("reason", F.coalesce("reason", F.when(F.col("blocked"), "blocklisted"),
                                                F.when(F.col("kept").isNull(), "superseded")))
               .where(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count(F.lit(1)).alias("fetches")))
    dropped.write.parquet(f"{out}/dropped")
    return written


def incremental_crawl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge crawls one at a time, in crawl_id order, into a latest-page table.

    Only decisive fetches (200 or 404) are merged; the newest fetch per canonical
    URL wins and a newest 404 deletes the page.  Merged crawls are recorded, so a
    restart skips them; re-merging one is harmless because newest-wins is
    idempotent and order-independent.
    """
    f = fetches(spark, data_dir).where(F.col("http_status").isin(200, 404))
    cols = ["canonical_url", "host", "fetch_id", "crawl_id", "fetched_at", "content_type", "body"]
    staged = f.select(*cols, (F.col("http_status") == 404).alias("gone"))
    table = ChangeLogTable(spark, job_dir(spark, "incremental_crawl_upsert"), key=["canonical_url"],
                           order=["fetched_at", "fetch_id"], tombstone="gone")
    crawls = sorted(r.crawl_id for r in staged.select("crawl_id").distinct().collect())
    for c in crawls:
        table.apply(staged.where(F.col("crawl_id") == c), c)
    return table.read().select(*cols)


def host_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85,
                  tol: float = 1e-12, max_iter: int = 1000) -> DataFrame:
    """PageRank of hosts over links of the latest crawled pages.

    Each iteration is one join of ranks with the edge list and one aggregation;
    the mass of hosts without out-links is spread uniformly.  The iteration
    stops when the L1 change drops below ``tol``; every iteration's ranks are
    checkpointed, keeping the plan and the recovery work of one iteration.
    """
    pages = latest_pages(fetches(spark, data_dir)).select(without_port(F.col("host")).alias("host"), link_hosts(F.col("body")).alias("links"))
    edges = materialize(pages.select(F.col("host").alias("src"), F.explode("links").alias("dst"))
                        .where(F.col("src") != F.col("dst")).distinct())
    nodes = pages.select(F.col("host").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    graph = materialize(nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left")
                        .join(in_deg.withColumnRenamed("dst", "node"), "node", "left")
                        .fillna(0, ["out_degree", "in_degree"]))
    n = graph.count()
    weighted = materialize(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out_degree")).alias("w")))
    ranks = materialize(graph.select("node", "out_degree", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "out_degree", F.col("rank").alias("old"),
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = materialize(new)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("l1"),
                        F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("d")).first()
        ranks = new.drop("old")
        dangling = stats.d or 0.0
        if stats.l1 < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return (ranks.join(graph.select("node", "in_degree"), "node")
            .select(F.col("node").alias("host"), "rank", F.col("out_degree").cast("int"),
                    F.col("in_degree").cast("int")))


# ---------------------------------------------------------------- DuckDB statements of the crawl jobs

_URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
_PARAMS = ("list_filter(string_split(substr(m.q, 2), '&'), lambda x: x <> '' AND NOT ("
           "starts_with(lower(split_part(x, '=', 1)), 'utm_') OR lower(split_part(x, '=', 1)) IN ('sessionid', 'ref')))")
FETCHES_CTE = f"""
parsed AS (SELECT *, regexp_extract(url, '{_URL_RE}', ['s', 'a', 'p', 'q', 'f']) AS m FROM crawl_fetches),
f AS (SELECT * EXCLUDE (m),
        regexp_replace(regexp_replace(lower(m.a), ':(80|443)$', ''), '\\.$', '') AS host,
        'https://' || regexp_replace(regexp_replace(lower(m.a), ':(80|443)$', ''), '\\.$', '')
          || CASE WHEN m.p = '' THEN '/' ELSE m.p END
          || CASE WHEN len({_PARAMS}) > 0 THEN '?' || array_to_string({_PARAMS}, '&') ELSE '' END
          AS canonical_url
      FROM parsed)
"""

CANONICALIZE_URLS_SQL = "WITH " + FETCHES_CTE + "SELECT DISTINCT url, canonical_url, host FROM f"

DISTINCT_URLS_PER_CRAWL_SQL = "WITH " + FETCHES_CTE + """
SELECT crawl_id, count(*)::BIGINT AS fetches, count(*) FILTER (WHERE http_status = 200)::BIGINT AS ok_fetches,
  count(DISTINCT canonical_url)::BIGINT AS distinct_urls,
  count(DISTINCT canonical_url) FILTER (WHERE http_status = 200)::BIGINT AS distinct_ok_urls,
  count(DISTINCT host)::BIGINT AS distinct_hosts
FROM f GROUP BY crawl_id
"""

TOP_HOSTS_BY_BYTES_SQL = "WITH " + FETCHES_CTE + """,
h AS (SELECT host, sum(coalesce(strlen(body), 0))::BIGINT AS bytes, count(*)::BIGINT AS fetches
      FROM f WHERE http_status = 200 GROUP BY host)
SELECT rank::INT AS rank, host, bytes, fetches FROM (
  SELECT *, row_number() OVER (ORDER BY bytes DESC, host) AS rank FROM h) WHERE rank <= 20
"""

URLS_NEW_IN_CRAWL_SQL = "WITH " + FETCHES_CTE + """,
ok AS (SELECT * FROM f WHERE http_status = 200),
latest AS (SELECT max(crawl_id) AS c FROM f)
SELECT canonical_url, any_value(host) AS host, min(fetched_at) AS first_fetched_at
FROM ok, latest WHERE crawl_id = latest.c
  AND canonical_url NOT IN (SELECT canonical_url FROM ok, latest WHERE crawl_id <> latest.c)
GROUP BY canonical_url
"""

URLS_IN_ALL_CRAWLS_SQL = "WITH " + FETCHES_CTE + """
SELECT canonical_url, any_value(host) AS host, count(*)::BIGINT AS ok_fetches
FROM f WHERE http_status = 200 GROUP BY canonical_url
HAVING count(DISTINCT crawl_id) = (SELECT count(DISTINCT crawl_id) FROM crawl_fetches)
"""

FETCH_HEADERS_LONG_SQL = """
SELECT fetch_id, (i - 1)::INT AS position, lower(trim(headers[i].name)) AS name, headers[i].value AS value
FROM (SELECT fetch_id, headers, generate_subscripts(headers, 1) AS i FROM crawl_fetches)
"""

FETCH_STATUS_ROLLUP_SQL = """
WITH s AS (SELECT crawl_id, CASE WHEN http_status IS NULL THEN 'failed'
                                 ELSE (http_status // 100)::VARCHAR || 'xx' END AS status_class,
                  coalesce(strlen(body), 0) AS b FROM crawl_fetches)
SELECT crawl_id, status_class, (grouping(crawl_id) + grouping(status_class))::INT AS level,
  count(*)::BIGINT AS fetches, sum(b)::BIGINT AS bytes
FROM s GROUP BY ROLLUP (crawl_id, status_class)
"""

RECRAWL_INTERVALS_SQL = "WITH " + FETCHES_CTE + """
SELECT fetch_id, canonical_url,
  lag(fetch_id) OVER w AS prev_fetch_id, lead(fetch_id) OVER w AS next_fetch_id,
  epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS gap_us,
  CASE WHEN lag(fetch_id) OVER w IS NULL THEN NULL
       ELSE http_status IS DISTINCT FROM lag(http_status) OVER w END AS status_changed
FROM f WINDOW w AS (PARTITION BY canonical_url ORDER BY fetched_at, fetch_id)
"""

_PATTERNS_CTE = """
p AS (SELECT regexp_replace(lower(trim(pattern)), '\\.$', '') AS pattern, category, added_at, removed_at
      FROM host_blocklist),
hits AS (SELECT f.fetch_id, f.host, f.fetched_at, p.* FROM f JOIN p ON
           (p.pattern NOT LIKE '*.%' AND f.host = p.pattern)
           OR (p.pattern LIKE '*.%' AND ends_with(f.host, substr(p.pattern, 2))))
"""

BLOCKLIST_SUFFIX_MATCH_SQL = "WITH " + FETCHES_CTE + "," + _PATTERNS_CTE + """
SELECT DISTINCT host, pattern, category FROM hits
"""

BLOCKLISTED_AT_FETCH_TIME_SQL = "WITH " + FETCHES_CTE + "," + _PATTERNS_CTE + """
SELECT fetch_id, host, fetched_at, list(DISTINCT pattern ORDER BY pattern) AS patterns,
  list(DISTINCT category ORDER BY category) AS categories
FROM hits WHERE added_at <= fetched_at AND (removed_at IS NULL OR fetched_at < removed_at)
GROUP BY fetch_id, host, fetched_at
"""

HEAVY_HITTER_HOSTS_SQL = "WITH " + FETCHES_CTE + """
SELECT host, count(*)::BIGINT AS fetches_approx FROM f GROUP BY host
HAVING count(*) > 0.01 * (SELECT count(*) FROM crawl_fetches)
"""
