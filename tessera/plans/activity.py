"""Batch analytics over the activity log.

``ingested_events`` is the batch form of the stream ingest: one row per
event_id from its earliest delivery, with normalized type, currency, country
and client fields.  "Clean" events additionally exclude client clocks more
than five minutes ahead of the server.  Dates and hours are computed from
epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.jsonfmt import is_json_object, json_field, json_object
from tessera.session import materialize, run_dir
from tessera.sources import load

KNOWN_TYPES = ["view", "click", "search", "add_to_cart", "purchase", "signup", "error"]
AHEAD_LIMIT_US = 5 * 60 * 1_000_000
DAY_US = 86_400 * 1_000_000
HOUR_US = 3_600 * 1_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_US)) * F.lit(HOUR_US))


def earliest_delivery(log: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the least received_at.

    Each column is picked on its own, by the same order and so from the same row; columns
    that a job doesn't use are then neither read nor shuffled.
    """
    picked = [F.min_by(c, "received_at").alias(c) for c in log.columns if c != "event_id"]
    return log.groupBy("event_id").agg(*picked).select(*log.columns)


def typed_events(rows: DataFrame) -> DataFrame:
    """Normalized, typed event columns of delivered rows."""
    return rows.select(
        "event_id", "user_id", "session_key",
        F.lower(F.trim("event_type")).alias("event_type"),
        "event_time", "received_at",
        utc_date(F.col("event_time")).alias("event_date"),
        "doc_id", "value",
        F.upper(F.trim("currency")).alias("currency"),
        F.upper(F.trim("country")).alias("country"),
        F.col("client.os").alias("os"), F.col("client.app_version").alias("app_version"),
        "payload")


def ingested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(earliest_delivery(load(spark, data_dir, "activity_log")))


def clean(events: DataFrame) -> DataFrame:
    """Events whose client clock is at most five minutes ahead of the server."""
    return events.where(F.unix_micros("event_time") - F.unix_micros("received_at") <= AHEAD_LIMIT_US)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(ingested_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: events, late arrivals, clocks ahead, greatest lag."""
    ev = ingested_events(spark, data_dir)
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (ev.select(utc_hour_start(F.col("received_at")).alias("hour_start"), lag.alias("lag"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lag") > AHEAD_LIMIT_US).alias("late"),
                 F.count_if(F.col("lag") < -AHEAD_LIMIT_US).alias("ahead"),
                 F.max("lag").alias("max_lag_us")))


def daily_event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day, one count column per known event type."""
    ev = clean_events(spark, data_dir)
    piv = ev.groupBy("event_date").pivot("event_type", KNOWN_TYPES).count()
    return piv.select("event_date", *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t)
                                      for t in KNOWN_TYPES])


def event_weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users by ISO weekday and UTC hour."""
    ev = clean_events(spark, data_dir)
    weekday = ((F.dayofweek("event_date") + 5) % 7 + 1).cast("int")
    hour = (F.floor(F.unix_micros("event_time") / F.lit(HOUR_US)) % 24).cast("int")
    return (ev.groupBy(weekday.alias("weekday"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def _purchases_with_value(ev: DataFrame) -> DataFrame:
    return ev.where((F.col("event_type") == "purchase") & F.col("value").isNotNull() & ~F.isnan("value"))


def event_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase values in 25-wide buckets, refunds and values of 250 or more apart."""
    ev = _purchases_with_value(clean_events(spark, data_dir))
    v = F.col("value")
    bucket = F.when(v < 0, -1).when(v >= 250, 10).otherwise(F.floor(v / 25)).cast("int")
    staged = ev.select(bucket.alias("bucket"), v.cast("decimal(18,2)").alias("amount"))
    b = F.col("bucket")
    return (staged.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(18,2)").alias("total"))
            .select("bucket",
                    F.when(b == -1, F.lit(None)).otherwise(b * 25).cast("double").alias("lower"),
                    F.when(b == 10, F.lit(None)).when(b == -1, 0).otherwise((b + 1) * 25)
                    .cast("double").alias("upper"),
                    "purchases", "total"))


def user_rolling_7d_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net purchase value per user and its sum over the last seven calendar days.

    Values are reduced to one row per user and day before the window, so the
    window sorts days, not events, even for the busiest user."""
    ev = _purchases_with_value(clean_events(spark, data_dir)).where(F.col("user_id").isNotNull())
    daily = (ev.groupBy("user_id", "event_date")
             .agg(F.sum(F.col("value").cast("decimal(18,2)")).alias("day_value"),
                  F.count(F.lit(1)).alias("day_purchases")))
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0))
    return daily.select("user_id", "event_date", F.col("day_value").cast("decimal(18,2)"),
                        "day_purchases", F.sum("day_value").over(w).cast("decimal(18,2)").alias("rolling_7d"))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users reaching view, then click, then add_to_cart, then purchase.

    Each step is the earliest event of its type after the previous step's
    event, found by joining typed events with the one-row-per-(user, day)
    result of the previous step; no user's day is ever collected into a list.
    """
    ev = clean_events(spark, data_dir).where(F.col("user_id").isNotNull()) \
        .select("user_id", "event_date", "event_type", F.struct("event_time", "event_id").alias("at"))
    keys = ["user_id", "event_date"]
    step = ev.where(F.col("event_type") == "view").groupBy(*keys).agg(F.min("at").alias("s0"))
    steps = [step]
    for i, t in enumerate(["click", "add_to_cart", "purchase"], start=1):
        prev = steps[-1]
        nxt = (ev.where(F.col("event_type") == t).join(prev, keys)
               .where(F.col("at") > F.col(f"s{i - 1}"))
               .groupBy(*keys).agg(F.min("at").alias(f"s{i}")))
        steps.append(nxt)
    counts = [s.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
              for s, name in zip(steps, ["viewers", "clickers", "carters", "buyers"])]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, "event_date", "left")
    return out.select("event_date", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                      for n in ["viewers", "clickers", "carters", "buyers"]])


def monday_of(d: Column) -> Column:
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first event and the share of each cohort active in later weeks."""
    ev = clean_events(spark, data_dir).where(F.col("user_id").isNotNull())
    active = ev.select("user_id", monday_of(F.col("event_date")).alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    staged = active.join(first, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id")
    return (staged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "users", "cohort_size",
                    (F.col("users") / F.col("cohort_size")).cast("double").alias("share")))


def session_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered event types, span, first user and last document of each client session."""
    ev = clean_events(spark, data_dir).where(F.col("session_key").isNotNull())
    order = F.struct("event_time", "event_id")
    doc_order = F.when(F.col("doc_id").isNotNull(), F.struct("event_time", "event_id"))
    seq = (ev.groupBy("session_key")
           .agg(F.min_by("user_id", order).alias("user_id"),
                F.sort_array(F.collect_list(F.struct("event_time", "event_id", "event_type"))).alias("evs"),
                F.min("event_time").alias("first_event_time"),
                F.max("event_time").alias("last_event_time"),
                F.max_by("doc_id", doc_order).alias("last_doc_id")))
    return seq.select("session_key", "user_id", F.transform("evs", lambda e: e["event_type"]).alias("types"),
                      "first_event_time", "last_event_time", "last_doc_id")


def split_payloads(log: DataFrame) -> DataFrame:
    """Delivered rows (each distinct delivery once) with ``malformed``."""
    rows = log.dropDuplicates(["event_id", "received_at"])
    return rows.withColumn("malformed", F.col("payload").isNotNull() & ~F.coalesce(
        is_json_object(F.col("payload")), F.lit(False)))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed-payload rows to a quarantine table and the others, with the
    payload parsed, to a clean table; return the quarantined rows."""
    out = run_dir(spark, "payload_quarantine")
    split = materialize(split_payloads(load(spark, data_dir, "activity_log")))
    split.where(F.col("malformed")).drop("malformed").write.parquet(f"{out}/quarantine")
    (split.where(~F.col("malformed")).withColumn("parsed", F.try_parse_json("payload"))
     .drop("malformed").write.parquet(f"{out}/parsed"))
    return spark.read.parquet(f"{out}/quarantine").select("event_id", "received_at", "event_type", "payload")


# Typed payload fields (name, JSON path, type).
PAYLOAD_FIELDS = [("ref", "$.ref", "string"), ("q", "$.q", "string"), ("dwell_ms", "$.dwell_ms", "bigint"),
                  ("page", "$.page", "int"), ("pos", "$.pos", "int"), ("qty", "$.qty", "int"),
                  ("sku", "$.sku", "string"), ("code", "$.code", "string"), ("retry", "$.ctx.retry", "int")]


def payload_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed top-level fields of well-formed event payloads."""
    objects = ingested_events(spark, data_dir).select("event_id", "event_type", json_object("payload").alias("payload"))
    staged = objects.where(F.col("payload").isNotNull()).select("event_id", "event_type", F.try_parse_json("payload").alias("v"))
    return staged.select("event_id", "event_type",
                         *[json_field(F.col("v"), path, kind).alias(name) for name, path, kind in PAYLOAD_FIELDS])


# Theta sketches are exact below 2^15 users and within about 0.6% (one standard error) above.
SKETCH_LG_ENTRIES = 15


def daily_user_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one mergeable sketch of the active users of each day, with its number of events."""
    ev = clean_events(spark, data_dir).where(F.col("user_id").isNotNull())
    daily = ev.groupBy("event_date").agg(F.theta_sketch_agg("user_id", SKETCH_LG_ENTRIES).alias("sketch"),
                                         F.count(F.lit(1)).alias("events"))
    out = run_dir(spark, "daily_user_sketches")
    daily.write.parquet(out)
    return spark.read.schema(daily.schema).parquet(out)


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day, estimated from the daily sketches."""
    return daily_user_sketches(spark, data_dir).select(
        "event_date", F.theta_sketch_estimate("sketch").cast("long").alias("users_approx"), "events")


def weekly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per week from Monday, merged from the daily sketches without the events."""
    merged = F.theta_union_agg("sketch", SKETCH_LG_ENTRIES)
    return (daily_user_sketches(spark, data_dir).groupBy(monday_of(F.col("event_date")).alias("week_start"))
            .agg(F.theta_sketch_estimate(merged).cast("long").alias("users_approx"), F.sum("events").alias("events")))


def late_event_drops(events: DataFrame, delays: tuple[int, ...] = (10, 60, 180, 360)) -> DataFrame:
    """Events per hour, and how many of them a watermark of each delay (in minutes) would drop.

    The watermark trails the greatest event time received before an event.  That is a running
    maximum within the minute of arrival, and one over the maxima of all earlier minutes, so
    no task sorts the whole log.
    """
    minute_us = 60 * 1_000_000
    arrived = (events.select(F.unix_micros("received_at").alias("at"), F.unix_micros("event_time").alias("time"))
               .groupBy("at", F.floor(F.col("time") / HOUR_US).alias("hour"))
               .agg(F.count(F.lit(1)).alias("n"), F.max("time").alias("time"))
               .withColumn("minute", F.floor(F.col("at") / minute_us)))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrived.groupBy("minute").agg(F.max("time").alias("time")).select("minute", F.max("time").over(earlier).alias("before"))
    within = Window.partitionBy("minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = (arrived.withColumn("within", F.max("time").over(within)).join(minutes, "minute")
            .select("hour", "n", F.greatest("before", "within").alias("high")))
    end = (F.col("hour") + 1) * HOUR_US
    dropped = [F.sum(F.when(end <= F.col("high") - d * minute_us, F.col("n")).otherwise(0)).alias(f"late_{d}") for d in delays]
    hours = seen.groupBy("hour").agg(F.sum("n").alias("events"), *dropped)
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("delay"), F.col(f"late_{d}").alias("dropped")) for d in delays]))
    return hours.select("hour", "events", each.alias("d")).select(
        F.col("d.delay").alias("delay_minutes"), F.timestamp_micros(F.col("hour") * HOUR_US).alias("window_start"), "events", "d.dropped")


# ---------------------------------------------------------------- DuckDB statements of the activity jobs

EVENTS_CTE = """
ing AS (SELECT * FROM activity_log
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
ev AS (SELECT event_id, user_id, session_key, lower(trim(event_type)) AS event_type, event_time, received_at,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, doc_id, value,
         upper(trim(currency)) AS currency, upper(trim(country)) AS country,
         client.os AS os, client.app_version AS app_version, payload FROM ing),
clean AS (SELECT * FROM ev WHERE epoch_us(event_time) - epoch_us(received_at) <= 300000000)
"""

ACTIVITY_STREAM_INGEST_SQL = "WITH " + EVENTS_CTE + """
SELECT event_id, user_id, session_key, event_type, event_time, received_at, event_date, doc_id, value,
  currency, country, os, app_version, payload FROM ev
"""

LATE_EVENT_AUDIT_SQL = "WITH " + EVENTS_CTE + """,
l AS (SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour_start,
        epoch_us(received_at) - epoch_us(event_time) AS lag FROM ev)
SELECT hour_start, count(*)::BIGINT AS events, count(*) FILTER (WHERE lag > 300000000)::BIGINT AS late,
  count(*) FILTER (WHERE lag < -300000000)::BIGINT AS ahead, max(lag)::BIGINT AS max_lag_us
FROM l GROUP BY hour_start
"""

DAILY_EVENT_TYPE_PIVOT_SQL = "WITH " + EVENTS_CTE + """
SELECT event_date,
  count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view, count(*) FILTER (WHERE event_type = 'click')::BIGINT AS click,
  count(*) FILTER (WHERE event_type = 'search')::BIGINT AS search, count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_cart,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase, count(*) FILTER (WHERE event_type = 'signup')::BIGINT AS signup,
  count(*) FILTER (WHERE event_type = 'error')::BIGINT AS error
FROM clean GROUP BY event_date
"""

EVENT_WEEKDAY_HOUR_MATRIX_SQL = "WITH " + EVENTS_CTE + """
SELECT isodow(event_time AT TIME ZONE 'UTC')::INT AS weekday, hour(event_time AT TIME ZONE 'UTC')::INT AS hour,
  count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM clean GROUP BY ALL
"""

EVENT_VALUE_HISTOGRAM_SQL = "WITH " + EVENTS_CTE + """,
p AS (SELECT CASE WHEN value < 0 THEN -1 WHEN value >= 250 THEN 10 ELSE floor(value / 25)::INT END AS bucket,
        value::DECIMAL(18,2) AS amount
      FROM clean WHERE event_type = 'purchase' AND value IS NOT NULL AND NOT isnan(value))
SELECT bucket::INT AS bucket, CASE WHEN bucket = -1 THEN NULL ELSE bucket * 25 END::DOUBLE AS lower,
  CASE WHEN bucket = 10 THEN NULL WHEN bucket = -1 THEN 0 ELSE (bucket + 1) * 25 END::DOUBLE AS upper,
  count(*)::BIGINT AS purchases, sum(amount)::DECIMAL(18,2) AS total
FROM p GROUP BY bucket
"""

USER_ROLLING_7D_VALUE_SQL = "WITH " + EVENTS_CTE + """,
d AS (SELECT user_id, event_date, sum(value::DECIMAL(18,2)) AS day_value, count(*)::BIGINT AS day_purchases
      FROM clean WHERE event_type = 'purchase' AND user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      GROUP BY user_id, event_date)
SELECT user_id, event_date, day_value::DECIMAL(18,2) AS day_value, day_purchases,
  sum(day_value) OVER (PARTITION BY user_id ORDER BY event_date
                       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS rolling_7d
FROM d
"""

RETENTION_COHORTS_SQL = "WITH " + EVENTS_CTE + """,
a AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM clean WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, ((a.week - c.cohort_week) // 7)::INT AS week_offset, count(*)::BIGINT AS users,
  any_value(s.cohort_size)::BIGINT AS cohort_size, count(*) / any_value(s.cohort_size) AS share
FROM a JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

SESSION_EVENT_SEQUENCES_SQL = "WITH " + EVENTS_CTE + """
SELECT session_key, first(user_id ORDER BY event_time, event_id) AS user_id,
  list(event_type ORDER BY event_time, event_id) AS types,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  last(doc_id ORDER BY event_time, event_id) FILTER (WHERE doc_id IS NOT NULL) AS last_doc_id
FROM clean WHERE session_key IS NOT NULL GROUP BY session_key
"""

ACTIVITY_HOURLY_COUNTS_STREAM_SQL = "WITH " + EVENTS_CTE + """,
h AS (SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start, * FROM clean)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type,
  count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM h GROUP BY window_start, event_type
"""

ACTIVITY_SESSIONS_STREAM_SQL = "WITH " + EVENTS_CTE + """,
g AS (SELECT user_id, event_time, event_type,
        CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE
             THEN 1 ELSE 0 END AS brk
      FROM clean WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM s GROUP BY user_id, sid
"""

STREAM_SLIDING_ACTIVE_USERS_SQL = "WITH " + EVENTS_CTE + """,
w AS (SELECT user_id, epoch_us(event_time) // 3600000000 - k AS h
      FROM clean, (SELECT unnest(range(24)) AS k) WHERE user_id IS NOT NULL)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp(h * 3600000000) + INTERVAL 24 HOUR AS window_end,
  count(DISTINCT user_id)::BIGINT AS active_users, count(*)::BIGINT AS events
FROM w GROUP BY h
"""

STREAM_VIEW_PURCHASE_JOIN_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT * FROM clean WHERE user_id IS NOT NULL AND doc_id IS NOT NULL),
m AS (SELECT c.event_id AS cart_event_id, c.user_id, c.doc_id, c.event_time AS cart_time,
        v.event_id AS view_event_id, v.event_time AS view_time,
        row_number() OVER (PARTITION BY c.event_id ORDER BY v.event_time DESC, v.event_id DESC) AS rn
      FROM e c JOIN e v ON c.user_id = v.user_id AND c.doc_id = v.doc_id AND v.event_type = 'view'
        AND v.event_time BETWEEN c.event_time - INTERVAL 10 MINUTE AND c.event_time
      WHERE c.event_type = 'add_to_cart')
SELECT cart_event_id, user_id, doc_id, cart_time, view_event_id, view_time FROM m WHERE rn = 1
"""

ABANDONED_CARTS_STREAM_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT * FROM clean WHERE user_id IS NOT NULL)
SELECT event_id AS cart_event_id, user_id, doc_id, event_time AS cart_time, value FROM e c
WHERE event_type = 'add_to_cart' AND event_time + INTERVAL 30 MINUTE < (SELECT max(event_time) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e p WHERE p.user_id = c.user_id AND p.event_type = 'purchase'
                    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE)
"""

STREAM_USER_STATE_SQL = "WITH " + EVENTS_CTE + """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
  coalesce(sum(value::DECIMAL(18,2)) FILTER (WHERE event_type = 'purchase' AND value IS NOT NULL
                                             AND NOT isnan(value)), 0)::DECIMAL(18,2) AS net_value,
  arg_max_null(event_type, (event_time, event_id)) AS last_event_type
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""

WEEKLY_DISTINCT_USERS_SQL = "WITH " + EVENTS_CTE + """
SELECT date_trunc('week', event_date)::DATE AS week_start, count(DISTINCT user_id)::BIGINT AS users_approx, count(*)::BIGINT AS events
FROM clean WHERE user_id IS NOT NULL GROUP BY ALL
"""

STREAM_LATE_EVENT_DROPS_SQL = "WITH " + EVENTS_CTE + """,
seen AS (SELECT epoch_us(event_time) // 3600000000 AS hour, max(epoch_us(event_time)) OVER (
           ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM clean)
SELECT delay::INT AS delay_minutes, make_timestamp(hour * 3600000000) AS window_start, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE (hour + 1) * 3600000000 <= high - delay::BIGINT * 60000000)::BIGINT AS dropped
FROM seen, (VALUES (10), (60), (180), (360)) AS d(delay) GROUP BY ALL
"""
