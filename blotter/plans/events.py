"""Incidents close in space and time: near repeats and bursts at one address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.events import count_close_pairs_between_groups, sessionize


def address_events(raw: DataFrame) -> DataFrame:
    """Distinct (incident, address, minute) events; rows without address or a strict date and time drop out.

    ``t`` counts minutes since 1970-01-01 00:00 (no time zone).
    """
    rows = raw.select(F.col("IncidntNum").alias("incident_id"), F.col("Address").alias("address"),
                      P.epoch_minutes("Date", "Time").alias("t"))
    return rows.where(F.col("address").isNotNull() & F.col("t").isNotNull()).distinct()


def near_repeat_pairs(raw: DataFrame, minutes: int = 60) -> DataFrame:
    """Pairs of different incidents at the same address within ``minutes`` of each other, per address.

    Pairs are counted per (address, time bucket) without being formed, so a
    busy address spreads over as many tasks as it has active hours.
    """
    ev = address_events(raw)
    out = count_close_pairs_between_groups(ev, "address", "incident_id", "t", minutes)
    return out.where(F.col("n_pairs") > 0)


NEAR_REPEAT_PAIRS_SQL = """
WITH e AS (
  SELECT DISTINCT IncidntNum AS i, Address AS a,
         epoch(CAST(try_strptime(Date, '%m/%d/%Y') AS DATE)) // 60
           + CAST(substr(Time, 1, 2) AS INTEGER) * 60 + CAST(substr(Time, 4, 2) AS INTEGER) AS t
  FROM incident_reports
  WHERE Address IS NOT NULL AND regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
    AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
SELECT x.a AS address, count(*) AS n_pairs
FROM e x JOIN e y ON x.a = y.a AND x.i <> y.i AND abs(x.t - y.t) <= 60
  AND (x.t < y.t OR (x.t = y.t AND x.i < y.i))
GROUP BY 1
"""


# Width of the time buckets sessions are first found in; sessions are chained across buckets,
# so a busy address spreads over one task per bucket rather than per day.
SESSION_BUCKET_MINUTES = 120


def address_incident_sessions(raw: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Bursts of incidents per address separated by quiet gaps longer than ``gap_minutes``."""
    ev = address_events(raw)
    tagged = sessionize(ev, "address", "t", gap_minutes, bucket=SESSION_BUCKET_MINUTES, extra=["incident_id"])
    sessions = tagged.groupBy("address", "session_start").agg(
        F.max("t").alias("end"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("incident_id").alias("n_incidents"),
    )
    return sessions.select(
        "address", P.minutes_to_timestamp("session_start").alias("session_start"),
        P.minutes_to_timestamp("end").alias("session_end"), "n_events", "n_incidents")


ADDRESS_INCIDENT_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT IncidntNum AS i, Address AS a,
         CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) + CAST(substr(Time, 1, 2) AS INTEGER) * INTERVAL 1 HOUR
           + CAST(substr(Time, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE AS ts
  FROM incident_reports
  WHERE Address IS NOT NULL AND regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
    AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')),
  g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY a ORDER BY ts, i) IS NULL
                         OR ts - lag(ts) OVER (PARTITION BY a ORDER BY ts, i) > INTERVAL 120 MINUTE
                       THEN 1 ELSE 0 END AS nw FROM e),
  s AS (SELECT *, sum(nw) OVER (PARTITION BY a ORDER BY ts, i ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT a AS address, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT i) AS n_incidents
FROM s GROUP BY a, sid
"""
