"""Sensor coherence: site readings, the threshold K and outside weather polls.

A reading is a message on a site's topic with a numeric ``fields.temperature``
(kelvin). K arrives on ``control/threshold`` as a bare JSON number. Each
weather observation of a site's city is compared with the mean of the site's
last ten readings: it is incoherent when they differ by more than the K in
force. Averages and K start at 0 and never expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.json import json_kind, numeric_text_value, with_json
from tickline.operators.forecast import forecast_hours
from tickline.operators.incidents import merge_runs
from tickline.operators.ordering import number_rows, rows_frame
from tickline.operators.sensors import asof_latest, classify_deviation, moving_average
from tickline.operators.thresholds import alarms_by_threshold
from tickline.runtime import prepare
from tickline.sources import read_table, with_tempk

THRESHOLD_TOPIC = "control/threshold"
WINDOW = 10
ROUNDING = 1e-9  # differences this close to K count as equal to it
ALARM_TEXT = "Temperature data is not coherent!"
ORDER = ["received_at", "seq"]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct broker messages (copies share seq)."""
    return read_table(prepare(spark), tables_dir, "mqtt_messages").dropDuplicates(["seq"])


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "sites")


def classify_messages(msgs: DataFrame, field: str = "temperature") -> DataFrame:
    """Parse sensor payloads: adds reason, sensor and ``field`` (null unless used).

    A message is used when its payload is a JSON object whose ``fields`` object
    holds ``field`` as a finite number or numeric text. The payload is parsed
    once; later steps read the parsed columns.
    """
    d = with_json(msgs, "payload", "_v")
    d = d.withColumn("_obj", F.coalesce(json_kind(F.col("_v")) == "object", F.lit(False)))
    d = d.withColumn("_f", F.try_variant_get(F.col("_v"), "$.fields", "variant")).withColumn(
        "_t", F.try_variant_get(F.col("_v"), f"$.fields.{field}", "variant")
    ).withColumn("sensor", F.try_variant_get(F.col("_v"), "$.sensor", "string"))
    d = d.withColumn("_fk", json_kind(F.col("_f"))).withColumn("_tk", json_kind(F.col("_t")))
    num = F.when(F.col("_tk") == "number", F.try_variant_get(F.col("_t"), "$", "double")).when(
        F.col("_tk") == "string", numeric_text_value(F.try_variant_get(F.col("_t"), "$", "string"))
    )
    d = d.withColumn("_num", num)
    finite = F.col("_num").isNotNull() & ~F.isnan("_num") & (F.abs("_num") != F.lit(float("inf")))
    reason = (
        F.when(~F.col("_obj"), F.lit("unparsable"))
        .when(F.coalesce(F.col("_fk"), F.lit("")) != "object", F.lit("no_fields"))
        .when(F.col("_t").isNull(), F.lit(f"no_{field}"))
        .when(~finite, F.lit(f"bad_{field}"))
        .otherwise(F.lit("used"))
    )
    d = d.withColumn("reason", reason)
    return d.withColumn(field, F.when(F.col("reason") == "used", F.col("_num"))).drop(
        "_v", "_obj", "_f", "_t", "_fk", "_tk", "_num"
    )


def site_messages_from(msgs: DataFrame, site_table: DataFrame) -> DataFrame:
    """Messages on a site's readings topic, with the site (the sites table is a small dimension)."""
    return msgs.join(site_table.select("site", "topic"), "topic")


def readings_from(msgs: DataFrame, site_table: DataFrame) -> DataFrame:
    """Numeric, finite temperature readings, one per distinct message (copies share seq).

    Messages are classified before copies are dropped, so the filter on the
    outcome sits above the deduplicating aggregate and each payload is parsed once.
    """
    c = classify_messages(site_messages_from(msgs, site_table)).select(
        "seq", "received_at", "site", "sensor", "temperature", "reason"
    )
    return c.dropDuplicates(["seq"]).where(F.col("reason") == "used").drop("reason")


def updates_from(msgs: DataFrame) -> DataFrame:
    """Threshold updates: payload, white space aside, is one JSON number."""
    m = with_json(msgs.where(F.col("topic") == THRESHOLD_TOPIC), "payload", "_v")
    m = m.withColumn("_k", json_kind(F.col("_v")))
    return m.where(F.col("_k") == "number").select("seq", "received_at", F.try_variant_get(F.col("_v"), "$", "double").alias("k"))


def observations_from(polls: DataFrame, site_table: DataFrame) -> DataFrame:
    """Successful polls matched to sites by city (trimmed, case ignored) and country."""
    ok = polls.where((F.col("status") == 200) & F.col("payload").isNotNull())
    s = site_table.select("site", F.lower(_strip(F.col("city"))).alias("_city"), F.col("country").alias("_country"))
    j = ok.join(s, (F.lower(_strip(ok["city"])) == s["_city"]) & (ok["country"] == s["_country"]))
    return with_tempk(j).select("poll_id", "polled_at", "site", "tempk")


def site_averages(readings: DataFrame, position: str | None = None, first: Sequence[str] = ()) -> DataFrame:
    """Per reading, the mean and list of its site's last ten readings (``position``: its place in the site).

    Columns in ``first`` order the readings before their time does.
    """
    return moving_average(readings, "temperature", [*first, *ORDER], ["site"], WINDOW, position=position)


def state_asof(obs: DataFrame, averages: DataFrame, updates: DataFrame) -> DataFrame:
    """Observations with the site's latest average and the latest K at or before them (0 if none)."""
    with_avg = asof_latest(obs, averages, "polled_at", "received_at", "average", ["poll_id"], ["seq"], ["site"], 0.0)
    polls = obs.select("poll_id", "polled_at").distinct()
    k = asof_latest(polls, updates, "polled_at", "received_at", "k", ["poll_id"], ["seq"], (), 0.0)
    out = with_avg.join(k.select("poll_id", "k"), "poll_id")
    return out.select("poll_id", "site", "polled_at", "tempk", "average", "k")


def verdicts_from(state: DataFrame) -> DataFrame:
    s = state.withColumnRenamed("tempk", "observed")
    v = classify_deviation(s, "average", "observed", "k")
    return v.select("poll_id", "site", "polled_at", "average", "observed", "k", "difference", "coherent")


def alarms_from(verdicts: DataFrame) -> DataFrame:
    v = verdicts.where(~F.col("coherent"))
    return v.select("poll_id", "site", "polled_at", "difference", "k", F.lit(ALARM_TEXT).alias("message"))


def site_messages(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    raw = read_table(prepare(spark), tables_dir, "mqtt_messages")
    msgs = raw.dropDuplicates(["seq"]) if distinct else raw
    return site_messages_from(msgs, sites(spark, tables_dir))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, finite temperature readings per site."""
    raw = read_table(prepare(spark), tables_dir, "mqtt_messages")
    return readings_from(raw, sites(spark, tables_dir))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and outcome, the number of messages: used, or dropped and why."""
    per_seq = site_messages(spark, tables_dir, distinct=False).groupBy("seq").agg(
        F.first("site").alias("site"),
        F.first("topic").alias("topic"),
        F.first("payload").alias("payload"),
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("_copies"),
    )
    c = classify_messages(per_seq)
    first = c.groupBy("site", "reason").agg(F.count(F.lit(1)).alias("messages"))
    repeated = (
        c.where(F.col("_copies") > 1)
        .groupBy("site")
        .agg(F.sum(F.col("_copies") - 1).alias("messages"))
        .select("site", F.lit("repeated").alias("reason"), "messages")
    )
    return first.unionByName(repeated)


def threshold_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages on the threshold topic whose payload is one bare JSON number.

    Copies are identical rows, so the topic filter runs before copies are
    dropped and reaches the Parquet scan.
    """
    raw = read_table(prepare(spark), tables_dir, "mqtt_messages").where(F.col("topic") == THRESHOLD_TOPIC)
    return updates_from(raw.dropDuplicates(["seq"]))


def current_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The K in force after all updates (0 when there is none), with that update's seq and time."""
    u = threshold_updates(spark, tables_dir)
    last = u.agg(F.max_by(F.struct("k", "seq", "received_at"), F.struct("received_at", "seq")).alias("l"))
    return last.select(
        F.coalesce(F.col("l.k"), F.lit(0.0)).alias("k"), F.col("l.seq").alias("seq"), F.col("l.received_at").alias("received_at")
    )


def threshold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each K was in force, plus the period before the first update."""
    u = number_rows(threshold_updates(spark, tables_dir), ORDER, name="_rn")
    nxt = rows_frame(u, [], "_rn", 0, 1, lambda w: {"valid_to": F.lead("received_at", 1).over(w)})
    periods = nxt.select("seq", "k", F.col("received_at").alias("valid_from"), "valid_to")
    first = threshold_updates(spark, tables_dir).agg(F.min_by("received_at", F.struct("received_at", "seq")).alias("valid_to"))
    before = first.select(
        F.lit(None).cast("long").alias("seq"), F.lit(0.0).alias("k"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return periods.unionByName(before)


def weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful polls of a site's city and country, with tempk when numeric."""
    return observations_from(read_table(prepare(spark), tables_dir, "weather_polls"), sites(spark, tables_dir))


def sensor_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the mean and list of its site's last ten readings."""
    return site_averages(sensor_readings(spark, tables_dir)).select("seq", "site", "received_at", "average", "window")


def global_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the mean and list of the last ten readings of all sites together."""
    r = sensor_readings(spark, tables_dir)
    return moving_average(r, "temperature", ORDER, (), WINDOW).select("seq", "received_at", "average", "window")


def observation_state_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation with its site's latest average and the latest K at or before it (0 if none)."""
    return state_asof(
        weather_observations(spark, tables_dir), sensor_moving_average(spark, tables_dir), threshold_updates(spark, tables_dir)
    )


def coherence_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation: average, observed temperature, K, their difference and the verdict."""
    return verdicts_from(observation_state_asof(spark, tables_dir))


def alarm_rate_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: observations judged, alarms raised and the alarm share."""
    v = coherence_verdicts(spark, tables_dir)
    g = v.groupBy("site").agg(F.count(F.lit(1)).alias("observations"), F.count(F.when(~F.col("coherent"), 1)).alias("alarms"))
    return g.withColumn("alarm_share", F.col("alarms") / F.col("observations"))


def coherence_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's unbroken runs of incoherent observations, with their start, end and largest difference."""
    judged = coherence_verdicts(spark, tables_dir).where(F.col("observed").isNotNull())
    judged = judged.select("site", "poll_id", "polled_at", "difference", (F.col("difference") - F.col("k") > ROUNDING).alias("bad"))
    return merge_runs(judged, ["site"], "polled_at", "poll_id", "bad").select(
        "site",
        F.col("first.id").alias("first_poll_id"),
        F.col("first.at").alias("started_at"),
        F.col("last.at").alias("last_alarm_at"),
        "ended_at",
        "alarms",
        "peak_difference",
    )


def threshold_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and each value K has had (0 included): the alarms there would be, had K always had that value."""
    obs = weather_observations(spark, tables_dir).where(F.col("tempk").isNotNull())
    averages = sensor_moving_average(spark, tables_dir)
    with_average = asof_latest(obs, averages, "polled_at", "received_at", "average", ["poll_id"], ["seq"], ["site"], 0.0)
    differences = with_average.select("site", "poll_id", (F.abs(F.col("average") - F.col("tempk")) - ROUNDING).alias("difference"))
    updates = threshold_updates(spark, tables_dir).select("k")
    return alarms_by_threshold(differences, updates.unionByName(spark.range(1).select(F.lit(0.0).alias("k"))).distinct())


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's hourly temperature for the next 12 hours, and for the last 12 as the same method would have forecast them."""
    return forecast_hours(sensor_readings(spark, tables_dir), "site", "received_at", "temperature")


def site_climate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures per site: its sensors' beside the outside air's; an hour may have only one of them."""
    inside = sensor_readings(spark, tables_dir).groupBy("site", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )
    polls = weather_observations(spark, tables_dir).where(F.col("tempk").isNotNull())
    outside = polls.groupBy("site", F.date_trunc("hour", "polled_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("tempk").alias("outside_temp")
    )
    return inside.join(outside, ["site", "hour"], "full").na.fill(0, ["readings", "observations"]).select(
        "site", "hour", "readings", "mean_temp", "min_temp", "max_temp", "observations", "outside_temp"
    )


def sensor_peer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor against the other sensors of its site, over the hours in which both sent readings.

    Readings are summed per site, hour and sensor first, so the peers' mean is the site's sum without
    the sensor's own. A sensor is incoherent when the means differ by more than the K in force.
    """
    own = (
        sensor_readings(spark, tables_dir).where(F.col("sensor").isNotNull())
        .groupBy("site", F.date_trunc("hour", "received_at").alias("hour"), "sensor")
        .agg(F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    site = own.groupBy("site", "hour").agg(F.sum("total").alias("site_total"), F.sum("n").alias("site_n"))
    hours = own.join(site, ["site", "hour"]).where(F.col("site_n") > F.col("n"))
    means = hours.groupBy("site", "sensor").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.col("total") / F.col("n")).alias("sensor_mean"),
        F.avg((F.col("site_total") - F.col("total")) / (F.col("site_n") - F.col("n"))).alias("peers_mean"),
    )
    apart = F.abs(F.col("sensor_mean") - F.col("peers_mean"))
    # K is a single row.
    judged = means.withColumn("difference", F.when(apart < 1e-9, 0.0).otherwise(apart)).join(F.broadcast(current_threshold(spark, tables_dir).select("k")))
    return judged.select("site", "sensor", "hours", "sensor_mean", "peers_mean", "difference", "k", (F.col("difference") <= F.col("k")).alias("coherent"))


def coherence_alarms_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch twin of the alarm stream: incoherent observations with the alarm text."""
    return alarms_from(coherence_verdicts(spark, tables_dir))


# Reference SQL (DuckDB JSON functions).

_READINGS = r"""
WITH m AS (SELECT DISTINCT ON (seq) * FROM mqtt_messages),
sm AS (SELECT m.*, s.site FROM m JOIN sites s ON m.topic = s.topic),
c AS (
  SELECT *,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' THEN try(json_type(payload, '$.fields')) END AS ft,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' AND try(json_type(payload, '$.fields')) = 'OBJECT'
         THEN try(json_type(payload, '$.fields.temperature')) END AS tt,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' THEN try(payload ->> '$.fields.temperature') END AS tx,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' THEN try(payload ->> '$.sensor') END AS sensor
  FROM sm),
v AS (
  SELECT *, CASE WHEN tt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(tx AS DOUBLE)
                 WHEN tt = 'VARCHAR' AND regexp_full_match(trim(tx), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(tx) AS DOUBLE) END AS num
  FROM c),
readings AS (SELECT seq, received_at, site, sensor, num AS temperature FROM v WHERE num IS NOT NULL AND isfinite(num))
"""

SENSOR_READINGS_SQL = _READINGS + "SELECT * FROM readings"

SENSOR_MOVING_AVERAGE_SQL = _READINGS + """
SELECT seq, site, received_at,
       avg(temperature) OVER w AS average, list(temperature) OVER w AS window
FROM readings WINDOW w AS (PARTITION BY site ORDER BY received_at, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

GLOBAL_MOVING_AVERAGE_SQL = _READINGS + """
SELECT seq, received_at,
       avg(temperature) OVER w AS average, list(temperature) OVER w AS window
FROM readings WINDOW w AS (ORDER BY received_at, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

MESSAGE_QUALITY_REPORT_SQL = r"""
WITH sm AS (SELECT m.*, s.site FROM mqtt_messages m JOIN sites s ON m.topic = s.topic),
g AS (SELECT seq, any_value(site) AS site, any_value(payload) AS payload, count(*) AS copies FROM sm GROUP BY seq),
c AS (
  SELECT *,
    json_valid(payload) AND try(json_type(payload)) = 'OBJECT' AS is_obj,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' THEN try(json_type(payload, '$.fields')) END AS ft,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' AND try(json_type(payload, '$.fields')) = 'OBJECT'
         THEN try(json_type(payload, '$.fields.temperature')) END AS tt,
    CASE WHEN json_valid(payload) AND try(json_type(payload)) = 'OBJECT' THEN try(payload ->> '$.fields.temperature') END AS tx
  FROM g),
v AS (
  SELECT *, CASE WHEN tt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(tx AS DOUBLE)
                 WHEN tt = 'VARCHAR' AND regexp_full_match(trim(tx), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(tx) AS DOUBLE) END AS num
  FROM c),
r AS (
  SELECT site, copies,
    CASE WHEN NOT is_obj THEN 'unparsable' WHEN ft IS DISTINCT FROM 'OBJECT' THEN 'no_fields'
         WHEN tt IS NULL THEN 'no_temperature' WHEN num IS NULL OR NOT isfinite(num) THEN 'bad_temperature'
         ELSE 'used' END AS reason
  FROM v)
SELECT site, reason, count(*)::BIGINT AS messages FROM r GROUP BY site, reason
UNION ALL
SELECT site, 'repeated' AS reason, sum(copies - 1)::BIGINT AS messages FROM r WHERE copies > 1 GROUP BY site
"""

_UPDATES = r"""
WITH tm AS (SELECT DISTINCT ON (seq) * FROM mqtt_messages WHERE topic = 'control/threshold'),
updates AS (
  SELECT seq, received_at, trim(payload)::DOUBLE AS k FROM tm
  WHERE json_valid(trim(payload)) AND try(json_type(trim(payload))) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))
"""

THRESHOLD_UPDATES_SQL = _UPDATES + "SELECT * FROM updates"

CURRENT_THRESHOLD_SQL = _UPDATES + """
SELECT coalesce((SELECT k FROM updates ORDER BY received_at DESC, seq DESC LIMIT 1), 0.0) AS k,
       (SELECT seq FROM updates ORDER BY received_at DESC, seq DESC LIMIT 1) AS seq,
       (SELECT received_at FROM updates ORDER BY received_at DESC, seq DESC LIMIT 1) AS received_at
"""

THRESHOLD_HISTORY_SQL = _UPDATES + """
SELECT seq, k, received_at AS valid_from, lead(received_at) OVER (ORDER BY received_at, seq) AS valid_to FROM updates
UNION ALL
SELECT NULL::BIGINT, 0.0, NULL::TIMESTAMPTZ, (SELECT min(received_at) FROM updates)
"""

_OBSERVATIONS = r"""
obs AS (
  SELECT p.poll_id, p.polled_at, s.site,
         CASE WHEN try(json_type(p.payload, '$.tempk')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (p.try(payload ->> '$.tempk'))::DOUBLE END AS tempk
  FROM weather_polls p JOIN sites s
    ON lower(regexp_replace(p.city, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.city, '^\s+|\s+$', '', 'g'))
   AND p.country = s.country
  WHERE p.status = 200 AND p.payload IS NOT NULL)
"""

WEATHER_OBSERVATIONS_SQL = "WITH " + _OBSERVATIONS + "SELECT poll_id, polled_at, site, tempk FROM obs"

_STATE = _READINGS + "," + _UPDATES.replace("WITH ", "", 1) + "," + _OBSERVATIONS + """,
ma AS (SELECT seq, site, received_at,
              avg(temperature) OVER (PARTITION BY site ORDER BY received_at, seq
                                     ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS average FROM readings),
st AS (
  SELECT o.poll_id, o.site, o.polled_at, o.tempk,
    coalesce((SELECT a.average FROM ma a WHERE a.site = o.site AND a.received_at <= o.polled_at
              ORDER BY a.received_at DESC, a.seq DESC LIMIT 1), 0.0) AS average,
    coalesce((SELECT u.k FROM updates u WHERE u.received_at <= o.polled_at
              ORDER BY u.received_at DESC, u.seq DESC LIMIT 1), 0.0) AS k
  FROM obs o)
"""

OBSERVATION_STATE_ASOF_SQL = _STATE + "SELECT poll_id, site, polled_at, tempk, average, k FROM st"

COHERENCE_VERDICTS_SQL = _STATE + """
SELECT poll_id, site, polled_at, average, tempk AS observed, k, abs(average - tempk) AS difference,
       coalesce(NOT (abs(average - tempk) > k), true) AS coherent
FROM st
"""

ALARM_RATE_PER_SITE_SQL = _STATE + """
SELECT site, count(*)::BIGINT AS observations,
       count(*) FILTER (WHERE abs(average - tempk) > k)::BIGINT AS alarms,
       count(*) FILTER (WHERE abs(average - tempk) > k) / count(*) AS alarm_share
FROM st GROUP BY site
"""

COHERENCE_ALARMS_SQL = _STATE + """
SELECT poll_id, site, polled_at, abs(average - tempk) AS difference, k,
       'Temperature data is not coherent!' AS message
FROM st WHERE abs(average - tempk) > k
"""

LATE_COHERENCE_ALARMS_SQL = COHERENCE_ALARMS_SQL + "AND polled_at <= (SELECT max(received_at) FROM mqtt_messages) - INTERVAL 10 MINUTE"

SITE_CLIMATE_HOURS_SQL = _READINGS + "," + _OBSERVATIONS + """,
i AS (SELECT site, date_trunc('hour', received_at) AS hour, count(*) AS readings, avg(temperature) AS mean_temp,
             min(temperature) AS min_temp, max(temperature) AS max_temp FROM readings GROUP BY ALL),
o AS (SELECT site, date_trunc('hour', polled_at) AS hour, count(*) AS observations, avg(tempk) AS outside_temp
      FROM obs WHERE tempk IS NOT NULL GROUP BY ALL)
SELECT site, hour, coalesce(readings, 0) AS readings, mean_temp, min_temp, max_temp,
       coalesce(observations, 0) AS observations, outside_temp
FROM i FULL JOIN o USING (site, hour)
"""

SENSOR_PEER_CHECK_SQL = _READINGS + "," + _UPDATES.replace("WITH ", "", 1) + """,
r AS (SELECT *, date_trunc('hour', received_at) AS hour FROM readings WHERE sensor IS NOT NULL),
own AS (SELECT site, hour, sensor, avg(temperature) AS mean FROM r GROUP BY ALL),
peers AS (SELECT own.site, own.hour, own.sensor, own.mean, avg(r.temperature) AS others
          FROM own JOIN r ON r.site = own.site AND r.hour = own.hour AND r.sensor <> own.sensor GROUP BY ALL),
means AS (SELECT site, sensor, count(*) AS hours, avg(mean) AS sensor_mean, avg(others) AS peers_mean FROM peers GROUP BY ALL),
d AS (SELECT *, CASE WHEN abs(sensor_mean - peers_mean) < 1e-9 THEN 0 ELSE abs(sensor_mean - peers_mean) END AS difference,
             coalesce((SELECT arg_max(k, (received_at, seq)) FROM updates), 0) AS k FROM means)
SELECT site, sensor, hours, sensor_mean, peers_mean, difference, k, difference <= k AS coherent FROM d
"""

COHERENCE_INCIDENTS_SQL = _STATE + """,
judged AS (SELECT *, abs(average - tempk) AS difference, abs(average - tempk) - k > 1e-9 AS bad FROM st WHERE tempk IS NOT NULL),
runs AS (SELECT *, row_number() OVER w - count(*) FILTER (WHERE bad) OVER w AS run, lead(polled_at) OVER w AS next_at, lead(bad) OVER w AS next_bad
      FROM judged WINDOW w AS (PARTITION BY site ORDER BY polled_at, poll_id))
SELECT site, arg_min(poll_id, (polled_at, poll_id)) AS first_poll_id, min(polled_at) AS started_at, max(polled_at) AS last_alarm_at,
       max(next_at) FILTER (WHERE NOT next_bad) AS ended_at, count(*) AS alarms, max(difference) AS peak_difference
FROM runs WHERE bad GROUP BY site, run
"""

THRESHOLD_WHAT_IF_SQL = _STATE + """,
ks AS (SELECT k FROM updates UNION SELECT 0.0)
SELECT site, ks.k, count(*) AS observations, count(*) FILTER (WHERE abs(average - tempk) - ks.k > 1e-9) AS alarms,
       count(*) FILTER (WHERE abs(average - tempk) - ks.k > 1e-9) / count(*) AS alarm_share
FROM st, ks WHERE tempk IS NOT NULL GROUP BY site, ks.k
"""
