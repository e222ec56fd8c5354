"""Models over incidents: k-means hotspots, monthly forecasts and a category classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parsing as P
from blotter.operators.calendar import materialize, month_index, span
from blotter.operators.counting import count_by
from blotter.plans.places import with_located_district
from blotter.plans.typing import distinct_by_row_id
from blotter.runtime import ship_by_value


# --- k-means hotspots --------------------------------------------------------------------

def hotspot_points(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Incident points (repeats kept) that lie inside some district polygon."""
    located = with_located_district(raw.select("X", "Y"), districts)
    return located.where(F.col("located_district").isNotNull()).select("lon", "lat")


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre per point (squared Euclidean in degrees), ties to the smaller cluster id."""
    d2 = F.array(*[(F.col("lon") - F.lit(x)) ** 2 + (F.col("lat") - F.lit(y)) ** 2 for x, y in centers])
    return points.withColumn("__d", d2).withColumn(
        "cluster_id", (F.array_position(F.col("__d"), F.array_min(F.col("__d"))) - 1).cast("int"))


def _means(points: DataFrame, centers) -> list[tuple[int, float, float, int]]:
    rows = _assign(points, centers).groupBy("cluster_id").agg(
        (F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("x"), (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("y"),
        F.sum("n").alias("n")).collect()
    return sorted((r["cluster_id"], r["x"], r["y"], r["n"]) for r in rows)


def _farthest(points: DataFrame, centers) -> tuple[float, float]:
    row = _assign(points, centers).orderBy(F.desc(F.array_min("__d")), "lon", "lat").first()
    return row["lon"], row["lat"]


def kmeans_hotspots(spark: SparkSession, points: DataFrame, k: int = 8, seed: int = 11,
                    settled: float = 1e-9) -> DataFrame:
    """k cluster centres of the points, refined until none moves by more than ``settled`` degrees.

    Equal points are counted once and weigh as many. MLlib's distributed k-means (k-means|| start) finds the
    clusters; exact Lloyd steps then make every centre the mean of the points nearest to it. A
    cluster that loses all its points starts again at the point farthest from its centre, so ``k`` come back;
    fewer than ``k`` different points are an error. Only the centres travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    counted = points.groupBy("lon", "lat").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if counted.count() < k:
            raise ValueError(f"{k} clusters need as many different points")
        vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(counted)
        model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-6, featuresCol="features", weightCol="n").fit(vec)
        centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        while len(centers) < k:
            centers.append(_farthest(counted, centers))
        moved = True
        while moved:
            stats = _means(counted, centers)
            found = {i: (x, y) for i, x, y, _ in stats}
            new = [found.get(i) or _farthest(counted, centers) for i in range(k)]
            moved = len(found) < k or any(abs(a - c) > settled or abs(b - d) > settled for (a, b), (c, d) in zip(new, centers))
            centers = new
        return spark.createDataFrame([(i, x, y, n) for i, x, y, n in stats], "cluster_id int, center_lon double, center_lat double, n long")
    finally:
        counted.unpersist()


# --- monthly forecast --------------------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("incident_year", T.IntegerType()),
    T.StructField("incident_month", T.IntegerType()),
    T.StructField("forecast_n", T.DoubleType()),
    T.StructField("fitted_months", T.IntegerType()),
])


def district_monthly_history(typed: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows per (district, month) for every district and month of the span, 0-filled.

    The result has one row per district and month, so it is materialized once
    (checkpointed) and every later step reads the stored rows.
    """
    names = districts.select("district").distinct()
    kept = typed.select(P.clean_label("district").alias("district"),
                        month_index(F.col("incident_year"), F.col("incident_month")).alias("month_idx")) \
        .where(F.col("month_idx").isNotNull()).join(names, "district", "left_semi")
    counts = materialize(count_by(kept, "district", "month_idx"))
    first, last = span(counts, "month_idx")
    grid = names.select("district", F.explode(F.sequence(first, last)).alias("month_idx"))
    filled = grid.join(counts, ["district", "month_idx"], "left")
    return materialize(filled.select(
        "district", "month_idx",
        F.floor(F.col("month_idx") / 12).cast("int").alias("incident_year"),
        (F.col("month_idx") % 12 + 1).cast("int").alias("incident_month"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
    ))


def fit_seasonal_trend(history: pd.DataFrame, horizon: int, half_life: float = 9.0) -> pd.DataFrame:
    """Forecast ``horizon`` months from a recent level and month-of-year effects of the whole history.

    Every month counts; one that is ``half_life`` months older weighs half as much. The month effects
    are drawn towards none, so that a short or thin series is not fitted to its noise.
    """
    history = history.sort_values("month_idx")
    t = history["month_idx"].to_numpy(dtype=float)
    y = history["n"].to_numpy(dtype=float)
    months = (history["month_idx"].to_numpy() % 12).astype(int)

    weight = 0.5 ** ((t.max() - t) / half_life)
    level = np.average(y, weights=weight)
    slow = 0.5 ** ((t.max() - t) / (4 * half_life))
    season = np.array([((y - level) * slow)[months == m].sum() / (slow[months == m].sum() + 4) for m in range(12)])
    season -= season.mean()
    future = np.arange(int(t.max()) + 1, int(t.max()) + 1 + horizon)
    pred = np.maximum(level + season[future % 12], 0.0)
    return pd.DataFrame({
        "district": history["district"].iloc[0],
        "incident_year": (future // 12).astype("int32"),
        "incident_month": (future % 12 + 1).astype("int32"),
        "forecast_n": pred,
        "fitted_months": np.int32(len(t)),
    })


def monthly_count_forecast(typed: DataFrame, districts: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of incident counts per district from its whole monthly history.

    A last month whose last day has no incident yet is incomplete: it is left out, and the forecast starts with it.
    Each district's series (one row per month, bounded by the calendar) is fitted in a grouped pandas function.
    """
    last = F.col("last")
    complete = typed.agg(F.max("incident_date").alias("last")).select(
        month_index(F.year(last), F.month(last)) - F.when(last == F.last_day(last), 0).otherwise(1)).scalar()
    history = district_monthly_history(typed, districts).where(F.col("month_idx") <= complete).select("district", "month_idx", "n")
    ship_by_value(fit_seasonal_trend)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_seasonal_trend(pdf, horizon)

    return history.groupBy("district").applyInPandas(fit, FORECAST_SCHEMA)


# --- category classifier -----------------------------------------------------------------

def classifier_features(typed: DataFrame) -> DataFrame:
    """Label (cleaned category) and inputs (hour, computed weekday, cleaned district, lon, lat) of all labelled rows.

    A missing input gets a value that no real one has, which the trees can split off.
    """
    lon, lat = F.col("lon"), F.col("lat")
    known = lon.isNotNull() & lat.isNotNull() & ~P.is_placeholder_point(lon, lat)
    return typed.select(
        "incident_year",
        P.clean_label("category").alias("label_text"),
        F.coalesce(F.col("incident_hour").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce(P.weekday_number("incident_date").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(P.clean_label("district"), F.lit("UNKNOWN")).alias("district_text"),
        F.when(known, lon).otherwise(-999.0).alias("lon"), F.when(known, lat).otherwise(-999.0).alias("lat"),
    ).where(F.col("label_text").isNotNull())


def category_classifier(spark: SparkSession, typed: DataFrame, split_year: int = 2015,
                        seed: int = 3) -> DataFrame:
    """Train a random forest on years up to ``split_year``, score later years; report accuracy.

    Rows without a year are scored as a part of their own. Output rows per split (train, test, undated): rows, accuracy, the accuracy of always
    predicting the most frequent training category, and weighted F1.
    """
    # The features are read by every fitting and scoring pass; keep them for the run.
    data = classifier_features(typed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_and_score(spark, data, split_year, seed)
    finally:
        data.unpersist()


def _fit_and_score(spark: SparkSession, data: DataFrame, split_year: int, seed: int) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    train = data.where(F.col("incident_year") <= split_year)
    test = data.where(F.col("incident_year") > split_year)
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCol="district_text", outputCol="district_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["district_idx"], outputCols=["district_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hour", "weekday", "district_vec", "lon", "lat"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, maxDepth=8,
                               minInstancesPerNode=20, minInfoGain=0.005, featureSubsetStrategy="all", seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    acc = MulticlassClassificationEvaluator(metricName="accuracy")
    f1 = MulticlassClassificationEvaluator(metricName="f1")
    majority = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first()
    top = majority["label_text"] if majority else None
    rows = []
    for name, part in (("train", train), ("test", test), ("undated", data.where("incident_year IS NULL"))):
        scored = model.transform(part)
        n = scored.count()
        base = part.agg(F.avg((F.col("label_text") == F.lit(top)).cast("double"))).first()[0] if n else None
        rows.append((name, n, acc.evaluate(scored) if n else None, base, f1.evaluate(scored) if n else None))
    schema = T.StructType([
        T.StructField("split", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("accuracy", T.DoubleType()), T.StructField("majority_accuracy", T.DoubleType()),
        T.StructField("weighted_f1", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


# --- category from the description -------------------------------------------------------

def category_from_description(raw: DataFrame, first_day: str = "2017-01-01", features: int = 1 << 14) -> DataFrame:
    """Name the category of every offense row since ``first_day`` from its description alone.

    A naive Bayes model counts on Spark which words, and which neighbouring pairs of words, go with which category in all earlier rows that have
    one. What the driver receives are these counts, one for each category and word bucket. Equal descriptions get equal answers; one
    that is missing or has only unknown words gets the category that is most frequent among the learning rows. The answer is null only
    where no earlier row has a category.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer

    rows = distinct_by_row_id(raw, day=P.strict_date("Date"), category=P.clean_label("Category"), description=F.col("Descript"))
    words = F.filter(F.split(F.upper(F.coalesce("description", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = rows.where("day IS NOT NULL").withColumn("words", words)
    known = materialize(rows.where((F.col("day") < first_day) & F.col("category").isNotNull()).groupBy("category", "words").agg(F.count("*").alias("n")))
    asked = rows.where(F.col("day") >= first_day)
    if known.isEmpty():
        return asked.select("pd_id", "category", F.lit(None).cast("string").alias("predicted_category"))
    labels = StringIndexer(inputCol="category", outputCol="label").fit(known)
    pairs, join = NGram(n=2, inputCol="words", outputCol="pairs"), SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    count = HashingTF(numFeatures=features, inputCol="terms", outputCol="features")
    learner = NaiveBayes(weightCol="n", smoothing=0.01)
    model = Pipeline(stages=[pairs, join, count, learner]).fit(labels.transform(known))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels).transform(model.transform(asked))
    return named.select("pd_id", "category", "predicted_category")
