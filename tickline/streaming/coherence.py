"""The live coherence job: outside temperatures checked against the readings that came before them."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.plans import sensors as sp
from tickline.streaming.carry import carried
from tickline.streaming.runner import read_sink, write_batch
from tickline.streaming.seen import SeenRows
from tickline.streaming.versions import Versions

READING = "seq long, received_at timestamp, site string, temperature double"
UPDATE = "seq long, received_at timestamp, k double"
OBSERVATION = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampType()),
    T.StructField("site", T.StringType()), T.StructField("tempk", T.DoubleType()),
])
ALARM = "poll_id long, site string, polled_at timestamp, difference double, k double, message string"
CLOCK = T.StructType([T.StructField("at", T.TimestampType())])
#: Polls are few and may come long before or after their readings: so many micro-batches keep each one's id.
POLLS_SETTLED = 1000


class CoherenceAlarms:
    """Judges each observation once, when the message feed has come ``delay_seconds`` past its time.

    Takes a tagged union of messages and weather polls. Readings are kept in a log by hour, so an observation is judged
    by all readings up to its time, whatever the order in which they and it arrived. Judging reads the hours of the
    observations that are due, and before those only as many as hold each site's last ten readings.
    """

    def __init__(self, site_table: DataFrame, out: str, carry: str, delay_seconds: int = 0):
        self.sites, self.out, self.delay = site_table, out, delay_seconds
        self.messages = SeenRows(os.path.join(carry, "messages"), ["seq"], "seq")
        self.polls = SeenRows(os.path.join(carry, "polls"), ["poll_id"], "poll_id", POLLS_SETTLED)
        self.state = Versions(os.path.join(carry, "state"))
        self.readings, self.counts, self.updates = (os.path.join(carry, x) for x in ("readings", "counts", "updates"))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = carried(spark, self.state.path(batch_id - 1, "waiting"), OBSERVATION, batch_id)
        reached = carried(spark, self.state.path(batch_id - 1, "clock"), CLOCK, batch_id).first()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read once for both feeds
        msgs = self.messages.take(batch.where("kind = 'message'").select(F.col("id").alias("seq"), F.col("t").alias("received_at"), "topic", "payload"), batch_id)
        polls = self.polls.take(batch.where("kind = 'poll'").select(
            F.col("id").alias("poll_id"), F.col("t").alias("polled_at"), "city", "country", "status", "payload"
        ), batch_id)
        batch.unpersist()
        new = sp.readings_from(msgs, self.sites).select("seq", "received_at", "site", "temperature", F.date_trunc("hour", "received_at").alias("hour")).checkpoint()
        write_batch(new, self.readings, batch_id)
        write_batch(new.groupBy("site", "hour").count(), self.counts, batch_id)
        write_batch(sp.updates_from(msgs).select("seq", "received_at", "k"), self.updates, batch_id)

        now = msgs.agg(F.max("received_at")).first()[0]
        clock = max((t for t in (reached and reached["at"], now) if t is not None), default=None)
        observations = waiting.unionByName(sp.observations_from(polls, self.sites).select(*OBSERVATION.fieldNames())).checkpoint()
        due = F.coalesce(F.unix_micros("polled_at") + self.delay * 1_000_000 <= F.unix_micros(F.lit(clock).cast("timestamp")), F.lit(False))
        write_batch(self._alarms(observations.where(due), batch_id), self.out, batch_id)
        self.state.write(observations.where(~due), batch_id, "waiting")
        self.state.write(spark.createDataFrame([(clock,)], CLOCK), batch_id, "clock")
        self.state.forget(spark, batch_id - 1)

    def _log(self, spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
        return spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") <= batch_id).drop("batch_id")

    def _alarms(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """The alarms of some observations by what has been read up to a micro-batch."""
        spark = observations.sparkSession
        first, last = observations.agg(F.min("polled_at"), F.max("polled_at")).first()
        if first is None:
            return spark.createDataFrame([], ALARM)
        # For each site the hour from which its last readings before the first observation begin.
        earlier = self._log(spark, self.counts, "site string, hour timestamp, count long", batch_id).groupBy("site", "hour").agg(F.sum("count").alias("n"))
        earlier = earlier.where(F.col("hour") < F.date_trunc("hour", F.lit(first).cast("timestamp")))
        later = F.coalesce(F.sum("n").over(Window.partitionBy("site").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        since = earlier.withColumn("later", later).where(F.col("later") < sp.WINDOW).groupBy("site").agg(F.min("hour").alias("since")).checkpoint()
        oldest = since.agg(F.min("since")).first()[0] or first
        log = self._log(spark, self.readings, f"{READING}, hour timestamp", batch_id)
        log = log.where((F.col("hour") >= F.date_trunc("hour", F.lit(oldest).cast("timestamp"))) & (F.col("received_at") <= F.lit(last).cast("timestamp")))
        held = log.join(since, "site", "left").where("since is null or hour >= since").select("seq", "received_at", "site", "temperature")
        state = sp.state_asof(observations, sp.site_averages(held), self._log(spark, self.updates, UPDATE, batch_id))
        return sp.alarms_from(sp.verdicts_from(state))

    def provisional(self, spark: SparkSession) -> DataFrame:
        """Alarms of the observations that still wait, by what is known so far."""
        last = read_sink(spark, self.out, T.StructType([T.StructField("batch_id", T.IntegerType())])).agg(F.max("batch_id")).first()[0]
        return spark.createDataFrame([], ALARM) if last is None else self._alarms(spark.read.schema(OBSERVATION).parquet(self.state.path(last, "waiting")), last)
