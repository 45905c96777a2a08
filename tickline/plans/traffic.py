"""Web-access analysis: the access log (history) and the live visit feed.

The access log gives page popularity; the visit feed gives live counts in
10-second windows sliding by 4 seconds. History minus live compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import traffic as ops
from tickline.operators.audience import audience
from tickline.operators.flow import page_moves
from tickline.operators.overlap import most_alike
from tickline.operators.sessions import number_sessions, page_sessions
from tickline.runtime import new_run_dir, prepare
from tickline.sources import load_access_log, read_table
from tickline.sources.loaders import mark_access_log, write_loaded
from tickline.streaming.runner import read_sink

TOP_K = 5
WINDOW = "10 seconds"
SLIDE = "4 seconds"
WATERMARK = "10 minutes"
SESSION_GAP_SECONDS = 1800


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "access_log")


def access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable accesses: rows with a page in 1..100, repeated lines kept."""
    clean, _ = load_access_log(access_log(spark, tables_dir))
    return clean


def write_accesses(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes usable accesses and set-aside lines as two tables in one pass; returns the usable ones."""
    log = access_log(spark, tables_dir)
    loaded = write_loaded(mark_access_log(log), folder or new_run_dir(spark, "access_log"))
    return read_sink(spark, loaded.clean, log.schema)


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose page is missing or outside 1..100, with the reason."""
    _, quarantine = load_access_log(access_log(spark, tables_dir))
    return quarantine


def page_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accesses per page (null pages ignored, out-of-range ids counted)."""
    return ops.count_by(access_log(spark, tables_dir), ["page_id"], "accesses", skip_null=["page_id"])


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most accessed pages, ties by page id."""
    return ops.top_k(page_access_counts(spark, tables_dir), "page_id", "accesses", TOP_K)


def user_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accesses per (user, page) over all pages."""
    return ops.count_by(access_log(spark, tables_dir), ["user_id", "page_id"], "accesses", skip_null=["page_id"])


def top_page_user_visits(spark: SparkSession, tables_dir: str, top: DataFrame | None = None) -> DataFrame:
    """Per user, visits to each of the five top pages, ordered by user and page.

    ``top`` is an already computed (for example cached) ``top_pages`` result.
    """
    log = access_log(spark, tables_dir)
    top = top if top is not None else top_pages(spark, tables_dir)
    visits = ops.count_by(ops.restrict_to(log, top, "page_id"), ["user_id", "page_id"], "visits")
    return visits.orderBy("user_id", "page_id")


def access_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, parted by pauses of more than half an hour, with their entry and exit page."""
    log = access_log(spark, tables_dir).select("user_id", "accessed_at", "page_id")
    return page_sessions(number_sessions(log, ["user_id"], "accessed_at", SESSION_GAP_SECONDS), "user_id", "accessed_at", "page_id")


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go from each page, and how often they leave from it (a null next page)."""
    return page_moves(access_log(spark, tables_dir), "user_id", "accessed_at", "page_id", SESSION_GAP_SECONDS)


def audience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accesses, different visitors, bytes and errors per hour and per day, for each page and for the site (a null page)."""
    return audience(access_log(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the five pages whose visitors overlap most with its own."""
    found = most_alike(access_log(spark, tables_dir), "page_id", "user_id", TOP_K)
    return found.toDF("page_id", "rank", "related_page", "shared_users", "similarity")


def page_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "page_visits")


def all_page_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per page and sliding window over the whole visit feed."""
    return ops.sliding_counts(page_visits(spark, tables_dir), "page", "visit_ts", WINDOW, SLIDE)


def window_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most visited pages of every sliding window."""
    counts = all_page_window_counts(spark, tables_dir)
    ranked = ops.rank_within(counts, ["window_start"], "visits", "page", TOP_K)
    return ranked.select("window_start", "window_end", "rank", "page", "visits")


def page_window_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's busiest sliding window and its number of non-empty windows."""
    return ops.peak_window(all_page_window_counts(spark, tables_dir), "page", "visits")


def late_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits behind the 10-minute watermark when the feed is read in arrival order."""
    late = ops.late_rows(page_visits(spark, tables_dir), "visit_ts", ["received_at", "seq"], 600.0)
    return late.select("seq", "page", "visit_ts", "received_at", "behind_seconds")


def live_window_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch twin of the live query: top pages' visits per sliding window."""
    top = top_pages(spark, tables_dir).select(F.col("page_id").alias("page"))
    visits = ops.restrict_to(page_visits(spark, tables_dir), top, "page")
    return ops.sliding_counts(visits, "page", "visit_ts", WINDOW, SLIDE)


def history_minus_live_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch twin of history minus live: accesses minus window visits per top page."""
    top = top_pages(spark, tables_dir)
    live = live_window_counts_batch(spark, tables_dir)
    j = live.join(F.broadcast(top.withColumnRenamed("page_id", "page")), "page")
    return j.select(
        "page", "window_start", "window_end", (F.col("accesses") - F.col("visits")).alias("difference")
    )


# Reference SQL (DuckDB, tables registered as views under their feed names).

ACCESS_LOG_LOAD_SQL = """
SELECT * FROM access_log WHERE page_id BETWEEN 1 AND 100
"""

PAGE_ACCESS_COUNTS_SQL = """
SELECT page_id, count(*)::BIGINT AS accesses
FROM access_log WHERE page_id IS NOT NULL GROUP BY page_id
"""

TOP_PAGES_SQL = """
SELECT page_id, count(*)::BIGINT AS accesses
FROM access_log WHERE page_id IS NOT NULL GROUP BY page_id
ORDER BY accesses DESC, page_id LIMIT 5
"""

USER_PAGE_COUNTS_SQL = """
SELECT user_id, page_id, count(*)::BIGINT AS accesses
FROM access_log WHERE page_id IS NOT NULL GROUP BY user_id, page_id
"""

TOP_PAGE_USER_VISITS_SQL = """
WITH top AS (
  SELECT page_id FROM access_log WHERE page_id IS NOT NULL GROUP BY page_id
  ORDER BY count(*) DESC, page_id LIMIT 5)
SELECT user_id, page_id, count(*)::BIGINT AS visits
FROM access_log WHERE page_id IN (SELECT page_id FROM top)
GROUP BY user_id, page_id ORDER BY user_id, page_id
"""

# Each visit expanded into the three 4-second-aligned starts that could hold it.
ALL_PAGE_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT page, epoch_us(visit_ts) AS t FROM page_visits),
c AS (SELECT page, t, (floor(t / 4000000)::BIGINT - j) * 4000000 AS s FROM v, range(0, 3) r(j))
SELECT page, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*)::BIGINT AS visits
FROM c WHERE t < s + 10000000 GROUP BY page, s
"""

WINDOW_TOP_PAGES_SQL = """
WITH v AS (SELECT page, epoch_us(visit_ts) AS t FROM page_visits),
c AS (SELECT page, t, (floor(t / 4000000)::BIGINT - j) * 4000000 AS s FROM v, range(0, 3) r(j)),
n AS (SELECT page, s, count(*)::BIGINT AS visits FROM c WHERE t < s + 10000000 GROUP BY page, s),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY visits DESC, page) AS rank FROM n)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       rank::INTEGER AS rank, page, visits
FROM r WHERE rank <= 5
"""

PAGE_WINDOW_PEAKS_SQL = """
WITH v AS (SELECT page, epoch_us(visit_ts) AS t FROM page_visits),
c AS (SELECT page, t, (floor(t / 4000000)::BIGINT - j) * 4000000 AS s FROM v, range(0, 3) r(j)),
n AS (SELECT page, s, count(*)::BIGINT AS visits FROM c WHERE t < s + 10000000 GROUP BY page, s),
r AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY visits DESC, s) AS rk,
             count(*) OVER (PARTITION BY page) AS windows FROM n)
SELECT page, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       visits, windows::BIGINT AS windows
FROM r WHERE rk = 1
"""

LATE_VISIT_REPORT_SQL = """
WITH m AS (
  SELECT *, max(visit_ts) OVER (ORDER BY received_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM page_visits)
SELECT seq, page, visit_ts, received_at,
       (epoch_us(mx) - epoch_us(visit_ts)) / 1e6 AS behind_seconds
FROM m WHERE visit_ts < mx - INTERVAL 10 MINUTE
"""

LIVE_WINDOW_COUNTS_SQL = """
WITH top AS (
  SELECT page_id FROM access_log WHERE page_id IS NOT NULL GROUP BY page_id
  ORDER BY count(*) DESC, page_id LIMIT 5),
v AS (SELECT page, epoch_us(visit_ts) AS t FROM page_visits WHERE page IN (SELECT page_id FROM top)),
c AS (SELECT page, t, (floor(t / 4000000)::BIGINT - j) * 4000000 AS s FROM v, range(0, 3) r(j))
SELECT page, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*)::BIGINT AS visits
FROM c WHERE t < s + 10000000 GROUP BY page, s
"""

HISTORY_MINUS_LIVE_SQL = """
WITH top AS (
  SELECT page_id, count(*) AS accesses FROM access_log WHERE page_id IS NOT NULL GROUP BY page_id
  ORDER BY accesses DESC, page_id LIMIT 5),
v AS (SELECT page, epoch_us(visit_ts) AS t FROM page_visits WHERE page IN (SELECT page_id FROM top)),
c AS (SELECT page, t, (floor(t / 4000000)::BIGINT - j) * 4000000 AS s FROM v, range(0, 3) r(j)),
n AS (SELECT page, s, count(*) AS visits FROM c WHERE t < s + 10000000 GROUP BY page, s)
SELECT n.page, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       (top.accesses - n.visits)::BIGINT AS difference
FROM n JOIN top ON n.page = top.page_id
"""

LIVE_WINDOW_COUNTS_HOURS_SQL = (
    LIVE_WINDOW_COUNTS_SQL.replace("/ 4000000)", "/ 14400000000)").replace("* 4000000 AS", "* 14400000000 AS").replace("s + 10000000)", "s + 36000000000)")
    .replace("t < s + 10000000 ", "t < s + 36000000000 ")
)

ACCESS_SESSIONS_SQL = """
WITH a AS (SELECT user_id, accessed_at, page_id,
                  lag(accessed_at) OVER (PARTITION BY user_id ORDER BY accessed_at) AS before FROM access_log),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR accessed_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY accessed_at RANGE UNBOUNDED PRECEDING)::INTEGER AS session_no FROM a)
SELECT user_id, session_no, min(accessed_at) AS started_at, max(accessed_at) AS ended_at, count(*)::BIGINT AS accesses,
       count(DISTINCT page_id)::BIGINT AS pages,
       (min({'t': accessed_at, 'p': page_id}) FILTER (WHERE page_id IS NOT NULL)).p AS entry_page,
       (max({'t': accessed_at, 'p': page_id}) FILTER (WHERE page_id IS NOT NULL)).p AS exit_page
FROM s GROUP BY user_id, session_no
"""

RELATED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT page_id, user_id FROM access_log WHERE page_id IS NOT NULL),
n AS (SELECT page_id, count(*) AS users FROM v GROUP BY page_id),
p AS (SELECT a.page_id, b.page_id AS related_page, count(*) AS shared_users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.page_id <> b.page_id GROUP BY 1, 2),
s AS (SELECT p.*, shared_users / (x.users + y.users - shared_users) AS similarity
      FROM p JOIN n x ON x.page_id = p.page_id JOIN n y ON y.page_id = p.related_page)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_page)::INTEGER AS rank,
       related_page, shared_users, similarity
FROM s QUALIFY rank <= 5
"""

PAGE_FLOW_SQL = """
WITH a AS (SELECT user_id, accessed_at, page_id,
                  lag(accessed_at) OVER (PARTITION BY user_id ORDER BY accessed_at) AS before FROM access_log),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR accessed_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY accessed_at RANGE UNBOUNDED PRECEDING) AS session_no FROM a),
p AS (SELECT *, lag(page_id) OVER (PARTITION BY user_id, session_no ORDER BY accessed_at, page_id) AS page_before
      FROM s WHERE page_id IS NOT NULL),
n AS (SELECT page_id, lead(page_id) OVER (PARTITION BY user_id, session_no ORDER BY accessed_at, page_id) AS next_page
      FROM p WHERE page_before IS DISTINCT FROM page_id)
SELECT page_id, next_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM n GROUP BY page_id, next_page
"""

AUDIENCE_REPORT_SQL = """
WITH a AS (SELECT *, 'hour' AS period, date_trunc('hour', accessed_at) AS period_start FROM access_log
           UNION ALL SELECT *, 'day', date_trunc('day', accessed_at) FROM access_log),
s AS (SELECT a.* EXCLUDE (page_id), page_id FROM a WHERE page_id IS NOT NULL
      UNION ALL SELECT a.* EXCLUDE (page_id), NULL FROM a)
SELECT period, period_start, page_id, count(*) AS accesses, count(DISTINCT user_id) AS visitors,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent, count(*) FILTER (WHERE status >= 400) AS errors
FROM s GROUP BY period, period_start, page_id
"""
