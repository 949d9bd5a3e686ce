"""Learned models over the listings and the yearly statistics (Spark MLlib).

Training runs as distributed MLlib jobs; features are built with DataFrame
expressions, so nothing is collected to the driver except model
coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators import series, stats
from bourse.session import new_output_dir
from bourse.sources.sinks import write_and_read


def _empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _stored(features: DataFrame) -> DataFrame:
    """Features written once: learning reads them again in every step."""
    spark = features.sparkSession
    return write_and_read(spark, features, new_output_dir(spark, "features"))


def _listing_terms() -> F.Column:
    words = F.split(F.lower(F.regexp_replace("name", r"[^\p{L}\p{N}]+", " ")), " ")
    words = F.filter(words, lambda w: w != "")
    return F.concat(words, F.array(F.concat(F.lit("industry="), F.col("industry")),
                                   F.concat(F.lit("exchange="), F.col("exchange"))))


def impute_missing_sectors(clean: DataFrame, features: int = 1 << 12) -> DataFrame:
    """Predict a sector for cleaned listings whose sector is empty.

    A listing whose industry is known among labelled listings gets that
    industry's most common sector (ties to the smallest label), so an
    industry that always maps to one sector keeps it.  Other listings get
    the prediction of a naive Bayes model trained on name words, industry
    and exchange.
    """
    labelled = clean.where(F.col("sector") != "")
    unlabelled = clean.where(F.col("sector") == "")
    if _empty(labelled):
        # No sector to learn: every prediction stays NULL.
        return unlabelled.select("ticker", "industry",
                                 F.lit(None).cast("string").alias("predicted_sector"))
    by_industry = (labelled.where(F.col("industry") != "")
                   .groupBy("industry", "sector").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("industry").agg(
                       F.min_by("sector", F.struct(-F.col("_n"), F.col("sector")))
                       .alias("_industry_sector")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="sector", outputCol="label"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=features),
        NaiveBayes(smoothing=1.0, modelType="multinomial"),
    ])
    model = pipeline.fit(labelled.withColumn("terms", _listing_terms()))
    to_label = IndexToString(inputCol="prediction", outputCol="_model_sector",
                             labels=model.stages[0].labels)
    scored = to_label.transform(model.transform(unlabelled.withColumn("terms", _listing_terms())))
    return (scored.join(by_industry, "industry", "left")
            .select("ticker", "industry",
                    F.coalesce("_industry_sector", "_model_sector").alias("predicted_sector")))


def monthly_return_profiles(quotes: DataFrame) -> DataFrame:
    """Per stock, the mean percent change of the month-end close for each
    calendar month (0 where a month never occurs)."""
    bars = series.monthly_ticker_bars(quotes).where(F.col("last_close").isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("ticker").orderBy("month")
    prev = F.lag("last_close").over(w)
    returns = bars.select("ticker", F.month("month").alias("m"),
                          F.when(prev != 0, (F.col("last_close") - prev) / prev * 100)
                          .alias("r"))
    profile = (returns.where(F.col("r").isNotNull())
               .groupBy("ticker").pivot("m", list(range(1, 13))).agg(F.avg("r")))
    months = [str(m) for m in range(1, 13)]
    return profile.select("ticker", *[F.coalesce(F.col(m), F.lit(0.0)).alias(f"m{m}")
                                      for m in months])


def ticker_return_clusters(quotes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stocks by their standardised monthly return profile
    (k-means); returns each stock's cluster and distance to its centre."""
    profiles = _stored(monthly_return_profiles(quotes))
    cols = [f"m{m}" for m in range(1, 13)]
    if _empty(profiles):
        return profiles.select("ticker", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("distance"), *cols)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(profiles)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(profiles)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    point = vector_to_array("features")
    chosen = F.element_at(centre, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(point, chosen, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("ticker", F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance"), *cols)


DIRECTION_FEATURES = ["pct_change", "range_pct", "log_volume", "volatility", "days"]


def direction_examples(quotes: DataFrame) -> DataFrame:
    """Per stock-year, features of the year and whether the next year's
    change is positive (NULL for a stock's last year)."""
    ty = stats.ticker_year_stats(quotes)
    vol = series.ticker_year_volatility(series.daily_returns(quotes))
    feats = (ty.join(vol, ["ticker", "year"], "left")
             .select("ticker", "year", "pct_change",
                     F.when(F.col("first_close") > 0,
                            (F.col("max_high") - F.col("min_low")) / F.col("first_close") * 100)
                     .alias("range_pct"),
                     F.log1p(F.greatest(F.col("avg_volume"), F.lit(0.0))).alias("log_volume"),
                     F.col("volatility"), F.col("days").cast("double").alias("days")))
    nxt = ty.select("ticker", (F.col("year") - 1).alias("year"),
                    (F.col("pct_change") > 0).cast("double").alias("label"))
    return (feats.join(nxt, ["ticker", "year"], "left")
            .na.fill(0.0, subset=DIRECTION_FEATURES))


def next_year_direction_model(quotes: DataFrame, test_years: int = 1) -> DataFrame:
    """Logistic regression of next-year direction on this year's statistics.

    Stock-years are split by time: the latest ``test_years`` labelled years
    are held out for testing, earlier ones train the model.  Every
    stock-year is scored; ``split`` tells train, test or unlabelled.
    """
    examples = _stored(direction_examples(quotes))
    labelled = examples.where(F.col("label").isNotNull())
    last = labelled.agg(F.max("year")).first()[0]
    cut = (last - test_years) if last is not None else 0
    split = (F.when(F.col("label").isNull(), F.lit("unlabelled"))
             .when(F.col("year") > cut, F.lit("test")).otherwise(F.lit("train")))
    examples = examples.withColumn("split", split)
    train = examples.where(F.col("split") == "train")
    if _empty(train):
        return examples.select("ticker", "year", "split", "label",
                               F.lit(None).cast("double").alias("predicted_up"),
                               F.lit(None).cast("double").alias("probability_up"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(examples)
    return scored.select("ticker", "year", "split", "label",
                         F.col("prediction").alias("predicted_up"),
                         vector_to_array("probability")[1].alias("probability_up"))


def held_out_accuracy(scored: DataFrame) -> float | None:
    """Share of held-out stock-years whose direction was predicted right."""
    row = (scored.where(F.col("split") == "test")
           .agg(F.avg((F.col("label") == F.col("predicted_up")).cast("double"))).first())
    return row[0]

