"""Text functions against plain-Python versions on generated date and time strings."""

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions import text as TX

_pieces = st.sampled_from(["", "1", "12", "3", "2016", "02", "30", "2017-01-02", " ", "x", "07", "24", "00"])
_dates = st.lists(_pieces, min_size=1, max_size=4).map("/".join)
_times = st.lists(_pieces, min_size=1, max_size=3).map(":".join)


def py_month_label(d):
    f = d.split("/")
    first, third = f[0], (f[2] if len(f) > 2 else "")
    return f"{first}/{third}" if first and third else None


def py_year_value(d):
    f = d.split("/")
    if len(f) < 3 or not f[2]:
        return None
    try:
        v = int(f[2])
    except ValueError:
        return None
    return v if -2**31 <= v < 2**31 else None


def py_hour_label(t):
    return t.split(":")[0]


@settings(max_examples=5, deadline=None)
@given(dates=st.lists(_dates, min_size=1, max_size=60), times=st.lists(_times, min_size=1, max_size=60))
def test_labels_match_python(spark, dates, times):
    n = max(len(dates), len(times))
    rows = [(dates[i % len(dates)], times[i % len(times)]) for i in range(n)] + [(None, None)]
    df = spark.createDataFrame(rows, "Date string, Time string")
    out = df.select("Date", "Time", TX.month_label("Date").alias("m"), TX.year_value("Date").alias("y"),
                    TX.hour_label("Time").alias("h"), TX.month_text("Date").alias("mt"),
                    TX.year_tail_text("Date").alias("yt")).collect()
    for r in out:
        if r.Date is None:
            assert r.m is None and r.y is None and r.h is None and r.mt is None
            continue
        assert r.m == py_month_label(r.Date)
        assert r.y == py_year_value(r.Date)
        assert r.h == py_hour_label(r.Time)
        assert r.mt == r.Date[0:2]
        assert r.yt == r.Date[6:]
