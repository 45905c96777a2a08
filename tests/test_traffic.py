import pytest

from tickline.plans import traffic as q
from tests.compare import assert_same

CASES = [
    (q.access_log_load, q.ACCESS_LOG_LOAD_SQL),
    (q.page_access_counts, q.PAGE_ACCESS_COUNTS_SQL),
    (q.top_pages, q.TOP_PAGES_SQL),
    (q.user_page_counts, q.USER_PAGE_COUNTS_SQL),
    (q.top_page_user_visits, q.TOP_PAGE_USER_VISITS_SQL),
    (q.all_page_window_counts, q.ALL_PAGE_WINDOW_COUNTS_SQL),
    (q.window_top_pages, q.WINDOW_TOP_PAGES_SQL),
    (q.page_window_peaks, q.PAGE_WINDOW_PEAKS_SQL),
    (q.late_visit_report, q.LATE_VISIT_REPORT_SQL),
    (q.live_window_counts_batch, q.LIVE_WINDOW_COUNTS_SQL),
    (q.history_minus_live_batch, q.HISTORY_MINUS_LIVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_top_pages_order_and_tie_break(spark, sf001):
    rows = q.top_pages(spark, sf001).collect()
    assert len(rows) == 5
    keys = [(-r.accesses, r.page_id) for r in rows]
    assert keys == sorted(keys)


def test_load_split_is_whole(spark, sf001):
    log = q.access_log(spark, sf001)
    assert q.access_log_load(spark, sf001).count() + q.access_log_quarantine(spark, sf001).count() == log.count()
