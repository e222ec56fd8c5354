"""Laws that tie the analyses together, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import reports
from blotter.sources import tables


def _total(df, col="n"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_sum_to_row_count(spark, sf001):
    n = tables.incident_reports(spark, sf001).count()
    for fn in (catalog.category_counts, catalog.district_counts, catalog.hourly_counts,
               catalog.canonical_categories, catalog.district_mismatch_counts, catalog.weekday_counts):
        assert _total(fn(spark, sf001)) == n, fn.__name__


def test_hours_by_volume_is_a_slice_of_dates_hourly(spark, sf001):
    typed = catalog.typed_incidents(spark, sf001)
    for date in reports.REPORT_DATES:
        a = {(r.incident_hour, r.n) for r in reports.hours_by_volume(typed, date).collect()}
        b = {(r.incident_hour, r.n) for r in reports.dates_hourly_counts(typed, [date]).collect()}
        assert a == b


def test_drill_down_sums_to_top_districts(spark, sf001):
    top = catalog.top_districts(spark, sf001).where(F.col("district").isNotNull())
    assert _total(catalog.top_districts_category_hour(spark, sf001)) == _total(top)
    assert catalog.restrict_to_top_k(spark, sf001).count() == _total(top)


def test_text_and_parsed_monthly_forms_agree_on_valid_dates(spark, sf001):
    text = {(int(r.year_text), int(r.month_text)): r.n for r in catalog.monthly_counts_text(spark, sf001).collect()
            if r.month_text.isdigit()}
    parsed = {(r.incident_year, r.incident_month): r.n for r in catalog.monthly_counts(spark, sf001).collect()}
    # Text slicing also counts impossible dates such as 02/30, so it is never below the parsed count.
    for key, n in parsed.items():
        assert text.get(key, 0) >= n


def test_series_follow_their_counts(spark, sf001):
    counts = [(r.category, r.n) for r in catalog.category_counts(spark, sf001).collect()]
    series = [(r.category, r.n) for r in catalog.series_category(spark, sf001).orderBy("position").collect()]
    assert counts == series


def test_dedupe_law(spark, sf001):
    raw = tables.incident_reports(spark, sf001)
    assert catalog.dedupe_incident_rows(spark, sf001).count() == raw.select("PdId").distinct().count()


def test_merge_is_idempotent(spark, sf001):
    first = sorted(catalog.merge_incident_updates(spark, sf001).collect())
    again = sorted(catalog.merge_incident_updates(spark, sf001).collect())
    assert first == again


def test_cube_grand_total(spark, sf001):
    n = tables.incident_reports(spark, sf001).count()
    cube = catalog.cube_year_district_category(spark, sf001)
    assert cube.where(F.col("grouping_id") == 7).first().n == n
    for gid in range(8):
        assert _total(cube.where(F.col("grouping_id") == gid)) == n


def test_resolution_history_same_for_any_version_block(spark, sf001):
    from blotter.plans import updates
    from tests.helpers import assert_same_rows, spark_rows
    feed = tables.incident_updates(spark, sf001)
    whole = spark_rows(updates.resolution_history(feed, block=10**9))
    for block in (1, 2, 3):
        assert_same_rows(spark_rows(updates.resolution_history(feed, block=block)), whole)


def test_sessions_same_for_any_bucket_width(spark, sf001):
    from blotter.operators.events import sessionize
    from blotter.plans import events
    from tests.helpers import assert_same_rows, spark_rows
    ev = events.address_events(tables.incident_reports(spark, sf001))

    def starts(bucket):
        return spark_rows(sessionize(ev, "address", "t", 120, bucket=bucket, extra=["incident_id"]))

    whole = starts(10**9)
    for bucket in (1, 61, 120, 1440):
        assert_same_rows(starts(bucket), whole)
