"""Additions to a cart that no purchase followed, found by timers in streaming state.

Per user, the state holds additions and purchases.  Each addition sets a timer; when the
watermark reaches it, every purchase that could settle the addition has been seen, and an
unsettled one is written while the stream runs.  Times are microseconds since 1970.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tessera.streaming.runner import run_available, session_settings

#: How long after an addition a purchase still settles it.
WAIT_US = 30 * 60 * 1_000_000
_CART = "user_id bigint, cart_event_id bigint, at bigint, doc_id bigint, value double"
_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class CartTimers(StatefulProcessor):
    """Emits a user's additions that have waited for ``WAIT_US`` without a purchase."""

    def init(self, handle) -> None:
        self.handle = handle
        self.carts = handle.getMapState("carts", "cart_event_id bigint", "at bigint, doc_id bigint, value double")
        self.purchases = handle.getMapState("purchases", "at bigint", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in rows:
            if row.event_type == "purchase":
                self.purchases.updateValue((row.at,), (True,))
            else:
                self.carts.updateValue((row.event_id,), (row.at, row.doc_id, row.value))
            self.handle.registerTimer(self._due(row.at))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        bought, found = [at for (at,), _ in self.purchases.iterator()], []
        for (event_id,), (at, doc_id, value) in list(self.carts.iterator()):
            if self._due(at) <= now:
                self.carts.removeKey((event_id,))
                if not any(at <= p <= at + WAIT_US for p in bought):
                    found.append(Row(user_id=key[0], cart_event_id=event_id, at=at, doc_id=doc_id, value=value))
        for at in bought:
            if self._due(at) <= now:  # all additions before it have had their timers
                self.purchases.removeKey((at,))
        return iter(found)

    def close(self) -> None:
        pass

    @staticmethod
    def _due(at: int) -> int:
        """The millisecond by which everything up to the end of the wait has passed."""
        return (at + WAIT_US) // 1000 + 1


def _carts(events: DataFrame) -> DataFrame:
    return events.where("event_type = 'add_to_cart'").select("user_id", F.col("event_id").alias("cart_event_id"), F.unix_micros("event_time").alias("at"), "doc_id", "value")


def _purchases(events: DataFrame) -> DataFrame:
    return events.where("event_type = 'purchase'").select("user_id", F.unix_micros("event_time").alias("at"))


def unsettled(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Additions without a purchase by the same user in the time they wait.

    Both are joined by user and half hour, so a busy user's events spread over many tasks.
    """
    slot = F.floor(F.col("at") / WAIT_US)
    bought = purchases.select(F.col("user_id").alias("buyer"), F.col("at").alias("bought_at"), F.explode(F.array(slot, slot - 1)).alias("slot"))
    settles = ((F.col("user_id") == F.col("buyer")) & (F.col("cart_slot") == F.col("slot")) &
               F.col("bought_at").between(F.col("at"), F.col("at") + WAIT_US))
    return carts.withColumn("cart_slot", slot).join(bought, settles, "left_anti").drop("cart_slot")


def abandoned_carts(stream: DataFrame, stored: DataFrame, revised: DataFrame | None, root: str) -> DataFrame:
    """Every abandoned addition so far: ``cart_event_id, user_id, doc_id, cart_time, value``.

    ``stream`` has a watermark, ``stored`` is the same events as a table, and ``revised``
    those that the stream missed or should not have seen.  The stream writes additions as
    their timers expire; those that still wait for the watermark are read from its state.
    Days of users with revised events are looked at again.
    """
    spark, checkpoint = stream.sparkSession, f"{root}/_checkpoints/carts"
    wanted = stream.where("event_type IN ('add_to_cart', 'purchase')").select(
        "user_id", "event_id", "event_type", "event_time", F.unix_micros("event_time").alias("at"), "doc_id", "value")
    with session_settings(spark, _STORE):
        found = wanted.groupBy("user_id").transformWithState(CartTimers(), _CART, "Append", "EventTime")
        run_available(found.writeStream.format("parquet").option("path", f"{root}/abandoned").option("checkpointLocation", checkpoint))
    held = lambda name: spark.read.format("statestore").option("stateVarName", name).load(checkpoint).select("key.*", "user_map_key.*", "user_map_value.*")
    carts = spark.read.schema(_CART).parquet(f"{root}/abandoned").unionByName(unsettled(held("carts"), held("purchases").select("user_id", "at")))
    if revised is not None:
        touched = revised.where("event_type IN ('add_to_cart', 'purchase')")
        again = touched.select("user_id", F.explode(F.array("event_date", F.date_sub("event_date", 1))).alias("day")).distinct()
        near = again.select("user_id", F.explode(F.array("day", F.date_add("day", 1))).alias("event_date")).distinct()
        events = stored.join(near, ["user_id", "event_date"], "left_semi")
        day = F.date_from_unix_date(F.floor(F.col("at") / 86_400_000_000).cast("int"))
        anew = unsettled(_carts(events), _purchases(events)).withColumn("day", day).join(again, ["user_id", "day"], "left_semi")
        carts = carts.withColumn("day", day).join(again, ["user_id", "day"], "left_anti").unionByName(anew)
    # The newest event is at least as new as the newest addition, so earlier days need not be read.
    last = F.date_from_unix_date(F.floor(F.lit(carts.agg(F.max("at")).first()[0]) / 86_400_000_000).cast("int"))
    newest = stored.where(F.col("event_date") >= last).agg(F.max(F.unix_micros("event_time"))).first()[0]
    return carts.where(F.col("at") + WAIT_US < newest).select("cart_event_id", "user_id", "doc_id", F.timestamp_micros("at").alias("cart_time"), "value")
