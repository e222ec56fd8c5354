"""Comparing two full downloads of the incident export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.plans.updates import MERGE_INCIDENT_UPDATES_SQL
from blotter.schema import RAW_COLUMNS

_COMPARED = sorted(c for c in RAW_COLUMNS if c != "PdId")


# The key of rows without a numeric row id. A key that is never null lets all steps share one shuffle of the export.
_NO_ID = -1


def _row_key(row_id: Column) -> Column:
    return F.coalesce(row_id, F.lit(_NO_ID)).alias("row_key")


def _by_row_key(export: DataFrame) -> DataFrame:
    """One row per row id: ``row_key`` and ``row``, a struct of the export's columns.

    Rows are dealt by row id before copies are dropped, so a task that reads a large file never sorts all of it. An export that brings its
    ``row_key`` along has one row for each, and stays where it is.
    """
    row = F.struct(*RAW_COLUMNS).alias("row")
    if "row_key" in export.columns:
        return export.select("row_key", row)
    return export.select(_row_key(P.row_id("PdId")), row).repartition("row_key").groupBy("row_key").agg(F.max("row").alias("row"))


def with_current_values(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """The export as it reads after all updates: one row per surviving row id, with its current category and resolution, and its ``row_key``.

    ``merged`` has ``pd_id, category, resolution``. A row id that the export lacks has only these.
    """
    joined = merged.select(_row_key(F.col("pd_id")), "category", "resolution").join(_by_row_key(raw), "row_key", "left")
    known = F.col("row_key") != _NO_ID
    values = {c: F.when(known, F.col(f"row.{c}")) for c in RAW_COLUMNS} | {"Category": F.col("category"), "Resolution": F.col("resolution")}
    values["PdId"] = F.when(known, F.coalesce("row.PdId", F.col("row_key").cast("string")))
    return joined.select("row_key", *[values[c].alias(c) for c in RAW_COLUMNS])


def compare_exports(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """The row ids that differ between two downloads: ``pd_id``, ``change`` (added, removed or changed) and ``changed_columns``.

    Rows are matched by ``PdId``; repeated rows count once. Text is compared exactly, and empty text counts as null. Of rows that both have,
    ``changed_columns`` lists the header names of the columns that differ, alphabetically. Each download is shuffled once, by row id.
    """
    def side(export: DataFrame, name: str, other: str) -> DataFrame:
        values = F.struct(*[F.when(F.col(f"row.{c}") != "", F.col(f"row.{c}")).alias(c) for c in _COMPARED])
        return _by_row_key(export).select("row_key", values.alias(name), F.lit(None).alias(other))

    both = side(previous, "old", "new").unionByName(side(fresh, "new", "old")).groupBy("row_key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in _COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differs) > 0, "changed")
    columns = F.when(change == "changed", differs).otherwise(F.array().cast("array<string>"))
    return both.select(F.nullif("row_key", F.lit(_NO_ID)).alias("pd_id"), change.alias("change"), columns.alias("changed_columns")).where("change IS NOT NULL")


_DIFFERING = ", ".join(f"CASE WHEN nullif(o.{c}, '') IS DISTINCT FROM nullif({'m' if c in ('Category', 'Resolution') else 'o'}.{c}, '') THEN '{c}' END" for c in _COMPARED)

COMPARE_EXPORT_SNAPSHOTS_SQL = f"""
WITH m AS ({MERGE_INCIDENT_UPDATES_SQL}), o AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, * FROM incident_reports),
  d AS (SELECT coalesce(o.pd_id, m.pd_id) AS pd_id, o.pd_id IS NULL AS added, m.pd_id IS NULL AS removed,
               list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS columns
        FROM o FULL OUTER JOIN m ON o.pd_id = m.pd_id)
SELECT pd_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN [] ELSE columns END AS changed_columns
FROM d WHERE added OR removed OR len(columns) > 0
"""
