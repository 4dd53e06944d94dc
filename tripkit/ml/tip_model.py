"""Tip model: feature table, split, training, description, evaluation, prediction, explanation, tuning.

Training is a Pipeline (mean imputation, category indexing with a NULL category, one-hot encoding, linear
regression) fitted on the training split only. The regression uses MLlib's normal-equation solver: one pass
aggregates the encoded columns' cross products (size bounded by the number of encoded columns, not rows) and
the solve happens on that small matrix, so no trip row reaches the Spark driver. One-hot columns of a feature
sum to one, which makes the system singular; the solver then falls back to quasi-Newton on the same
aggregated matrix, which still attains the least squared error.
"""

from __future__ import annotations

import concurrent.futures
import contextlib
import random
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.ids import category_text
from tripkit.operators.quantiles import exact_lower_medians

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("PULocationID", "DOLocationID", "payment_type")
FEATURES = ("passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
            "tolls_amount")
LABEL = "tip_amount"
TABLE_COLUMNS = FEATURES + (LABEL,)
# The category that stands for a missing value.
NULL_CATEGORY = "__null__"
# Seed of the train/eval split and of the tuning draws.
SPLIT_SEED = 20230301
TRAIN_PERCENT = 80


# ---------------------------------------------------------------- feature table and split

def feature_table(yellow: DataFrame) -> DataFrame:
    """The typed tip-model table: yellow rows with a non-zero fare (NULL fares dropped, negatives kept),
    whole-number passenger counts, ids and payment type as category text, the tip label copied."""
    return yellow.where(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        category_text("PULocationID").alias("PULocationID"),
        category_text("DOLocationID").alias("DOLocationID"),
        category_text("payment_type").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"))


def write_feature_table(spark: SparkSession, yellow: DataFrame, table: str, path: str) -> DataFrame:
    """Write the feature table as a catalog table at ``path``, replacing it, and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    feature_table(yellow).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return spark.table(table)


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def split_column(seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'eval' from a seeded hash of the row's values: the same row always lands on the same side,
    whatever the order or partitioning of the input."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in TABLE_COLUMNS]), F.lit(100))
    return F.when(h < train_percent, F.lit("train")).otherwise(F.lit("eval"))


def split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled rows with a ``split`` column, about 80% train and 20% eval."""
    return labelled(features).withColumn("split", split_column(seed))


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "train").drop("split")


def eval_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "eval").drop("split")


# ---------------------------------------------------------------- training

def _encoded_inputs(df: DataFrame) -> DataFrame:
    """Numeric features as doubles; a missing category becomes the NULL category."""
    return df.withColumns({**{f"{c}__num": F.col(c).cast("double") for c in NUMERIC},
                           **{f"{c}__cat": F.coalesce(F.col(c), F.lit(NULL_CATEGORY)) for c in CATEGORICAL}})


def _with_null_labels(model: StringIndexerModel) -> list[StringIndexerModel]:
    """One indexer per categorical feature from the jointly fitted labels, each with the NULL category
    added when training did not see it."""
    return [StringIndexerModel.from_labels(list(ls) + ([] if NULL_CATEGORY in ls else [NULL_CATEGORY]),
                                           inputCol=f"{c}__cat", outputCol=f"{c}__idx", handleInvalid="keep")
            for c, ls in zip(CATEGORICAL, model.labelsArray)]


def _fit_encoding(prepared: DataFrame) -> PipelineModel:
    """The steps that turn prepared inputs into a ``features`` vector.

    Each numeric feature is its value with NULL replaced by the training mean; each categorical feature
    gives one indicator per training value plus one for NULL; an unseen value encodes as all zeros.
    """
    imputer = Imputer(strategy="mean", inputCols=[f"{c}__num" for c in NUMERIC],
                      outputCols=[f"{c}__imp" for c in NUMERIC]).fit(prepared)
    indexers = _with_null_labels(StringIndexer(
        inputCols=[f"{c}__cat" for c in CATEGORICAL], outputCols=[f"{c}__idx" for c in CATEGORICAL],
        handleInvalid="keep", stringOrderType="alphabetAsc").fit(prepared))
    stages = [imputer, *indexers]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL],
                            outputCols=[f"{c}__vec" for c in CATEGORICAL], dropLast=True)
    stages.append(encoder.fit(PipelineModel(stages=stages).transform(prepared)))
    stages.append(VectorAssembler(inputCols=[f"{c}__imp" for c in NUMERIC] + [f"{c}__vec" for c in CATEGORICAL],
                                  outputCol="features"))
    return PipelineModel(stages=stages)


@contextlib.contextmanager
def _encoded(train: DataFrame) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """The encoding fitted on ``train`` and the encoded rows, whose inputs are cached (memory, then disk) meanwhile."""
    inputs = [f"{c}__num" for c in NUMERIC] + [f"{c}__cat" for c in CATEGORICAL]
    prepared = _encoded_inputs(train).select(*inputs, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoding = _fit_encoding(prepared)
        yield encoding, encoding.transform(prepared).select("features", LABEL)
    finally:
        prepared.unpersist()


def _fit_regression(encoding: PipelineModel, encoded: DataFrame, reg_param: float, elastic_net: float) -> PipelineModel:
    regression = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                                  solver="normal", regParam=reg_param, elasticNetParam=elastic_net,
                                  standardization=True, maxIter=200, tol=1e-10)
    return PipelineModel(stages=[*encoding.stages, regression.fit(encoded)])


def fit(train: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0) -> PipelineModel:
    """Fit the encoding on ``train`` and a linear regression on the encoded rows."""
    with _encoded(train) as (encoding, encoded):
        return _fit_regression(encoding, encoded, reg_param, elastic_net)


def predict(model: PipelineModel, rows: DataFrame, output: str = "predicted_tip_amount") -> DataFrame:
    """The rows, columns unchanged, plus the model's prediction."""
    scored = model.transform(_encoded_inputs(rows))
    return scored.select(*[F.col(c) for c in rows.columns], F.col("prediction").alias(output))


def save(model: PipelineModel, path: str) -> None:
    """Store the model, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def training_summary(model: PipelineModel, train: DataFrame) -> DataFrame:
    """One row: training rows, encoded columns and the mean squared training error."""
    n_encoded = model.stages[-1].numFeatures
    scored = predict(model, train, "p")
    return scored.agg(F.count(F.lit(1)).alias("n_train"),
                      F.lit(n_encoded).cast("bigint").alias("n_encoded"),
                      F.avg(F.pow(F.col(LABEL) - F.col("p"), 2)).alias("train_mse"))


# ---------------------------------------------------------------- description and evaluation

# Quantile summary accuracy for the median absolute error: rank error at most n / 100000.
MEDIAN_ACCURACY = 100_000


def feature_info(rows: DataFrame) -> DataFrame:
    """One row per feature: range, mean, exact lower median, sample standard deviation (numeric features),
    the number of distinct values (categorical features) and the number of NULLs.

    The medians come from ``exact_lower_medians`` (a few aggregation passes, no sort); everything else from
    one aggregation pass.
    """
    medians = exact_lower_medians(rows, NUMERIC)
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(c).alias(f"{c}__mean"),
                 F.lit(medians[c]).cast("double").alias(f"{c}__median"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.count_if(x.isNull()).alias(f"{c}__nulls")]
    for c in CATEGORICAL:
        aggs += [F.count_distinct(c).alias(f"{c}__cats"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = rows.agg(*aggs)
    none = F.lit(None).cast("double")
    entries = []
    for c in FEATURES:
        if c in NUMERIC:
            entries.append(F.struct(F.lit(c).alias("input"), F.col(f"{c}__min").alias("min"),
                                    F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                                    F.col(f"{c}__median").cast("double").alias("median"),
                                    F.col(f"{c}__stddev").alias("stddev"),
                                    F.lit(None).cast("bigint").alias("category_count"),
                                    F.col(f"{c}__nulls").cast("bigint").alias("null_count")))
        else:
            entries.append(F.struct(F.lit(c).alias("input"), none.alias("min"), none.alias("max"),
                                    none.alias("mean"), none.alias("median"), none.alias("stddev"),
                                    F.col(f"{c}__cats").cast("bigint").alias("category_count"),
                                    F.col(f"{c}__nulls").cast("bigint").alias("null_count")))
    return wide.select(F.inline(F.array(*entries)))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Six regression metrics of the model on labelled ``rows``, in one aggregation pass."""
    scored = predict(model, labelled(rows), "p").select(F.col(LABEL).alias("y"), "p")
    err = F.col("y") - F.col("p")
    log_ok = F.min(F.least("y", "p")) > -1
    stats = scored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(F.pow(err, 2)).alias("mean_squared_error"),
        F.when(log_ok, F.avg(F.pow(F.log1p("p") - F.log1p("y"), 2))).alias("mean_squared_log_error"),
        F.percentile_approx(F.abs(err), 0.5, MEDIAN_ACCURACY).alias("median_absolute_error"),
        F.sum(F.pow(err, 2)).alias("sse"), F.var_pop("y").alias("var_y"), F.count(F.lit(1)).alias("n"),
        F.var_pop(err).alias("var_err"))
    return stats.select("mean_absolute_error", "mean_squared_error", "mean_squared_log_error",
                        F.col("median_absolute_error").cast("double").alias("median_absolute_error"),
                        (1 - F.col("sse") / (F.col("var_y") * F.col("n"))).alias("r2_score"),
                        (1 - F.col("var_err") / F.col("var_y")).alias("explained_variance"))


# ---------------------------------------------------------------- explanation

@dataclass
class LinearTerms:
    """The fitted model read as an intercept plus per-feature terms."""
    intercept: float
    numeric: dict[str, tuple[float, float]]          # feature -> (weight, training mean)
    categorical: dict[str, tuple[dict[str, float], float]]  # feature -> (category weights, sum w_j * mean_j)
    baseline: float


def linear_terms(model: PipelineModel, train: DataFrame) -> LinearTerms:
    """Weights and training means of every encoded column, read from the model and one ``Summarizer`` pass
    over the encoded training rows (its size is the number of encoded columns)."""
    lr = model.stages[-1]
    w = lr.coefficients.toArray()
    encoded = PipelineModel(stages=model.stages[:-1]).transform(_encoded_inputs(train))
    means = encoded.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"].toArray()
    pos = 0
    numeric = {}
    for c in NUMERIC:
        numeric[c] = (float(w[pos]), float(means[pos]))
        pos += 1
    indexers = {s.getOutputCol(): s for s in model.stages if isinstance(s, StringIndexerModel)}
    categorical = {}
    for c in CATEGORICAL:
        labels = list(indexers[f"{c}__idx"].labels)
        size = len(labels)
        weights = {labels[i]: float(w[pos + i]) for i in range(size)}
        offset = float(sum(w[pos + i] * means[pos + i] for i in range(size)))
        categorical[c] = (weights, offset)
        pos += size
    baseline = float(lr.intercept + sum(w[i] * means[i] for i in range(len(w))))
    return LinearTerms(float(lr.intercept), numeric, categorical, baseline)


def attribution_columns(terms: LinearTerms) -> dict[str, Column]:
    """Each feature's attribution as a native expression: weight times (encoded value minus training mean),
    summed over the feature's encoded columns."""
    out = {}
    for c, (weight, mean) in terms.numeric.items():
        out[c] = F.lit(weight) * (F.coalesce(F.col(c).cast("double"), F.lit(mean)) - F.lit(mean))
    for c, (weights, offset) in terms.categorical.items():
        table = F.create_map(*[x for k, v in sorted(weights.items()) for x in (F.lit(k), F.lit(v))])
        key = F.coalesce(F.col(c), F.lit(NULL_CATEGORY))
        out[c] = F.coalesce(F.element_at(table, key), F.lit(0.0)) - F.lit(offset)
    return out


def explain(model: PipelineModel, train: DataFrame, rows: DataFrame, top_k: int = 3) -> DataFrame:
    """Predict each labelled row and list its ``top_k`` most influential features (largest absolute
    attribution first, ties by name), with the baseline prediction at the training means."""
    terms = linear_terms(model, train)
    attrs = attribution_columns(terms)
    scored = predict(model, labelled(rows), "prediction_value")
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), attrs[name].alias("attribution"))
                      for name in sorted(attrs)])

    def order(left, right):
        la, ra = F.abs(left["attribution"]), F.abs(right["attribution"])
        return (F.when(la > ra, F.lit(-1)).when(la < ra, F.lit(1))
                 .when(left["feature"] < right["feature"], F.lit(-1))
                 .when(left["feature"] > right["feature"], F.lit(1)).otherwise(F.lit(0)))

    top = F.slice(F.array_sort(pairs, order), 1, top_k)
    return scored.select(*[F.col(c) for c in TABLE_COLUMNS],
                         top.alias("top_feature_attributions"),
                         F.lit(terms.baseline).alias("baseline_prediction_value"),
                         "prediction_value",
                         F.lit(0.0).alias("approximation_error"))


# ---------------------------------------------------------------- tuning

L2_CANDIDATES = (0.0, 0.1, 1.0, 10.0)
L1_RANGE = (0.0, 20.0)


def draw_trials(n_trials: int = 5, seed: int = SPLIT_SEED) -> list[tuple[int, float, float]]:
    """Seeded random search: (trial_id, l1, l2) with l1 uniform in [0, 20] and l2 from the candidates."""
    rng = random.Random(seed)
    return [(i + 1, rng.uniform(*L1_RANGE), rng.choice(L2_CANDIDATES)) for i in range(n_trials)]


def penalty_params(l1: float, l2: float) -> tuple[float, float]:
    """Elastic-net parameters for L1 and L2 penalties: regParam = l1 + l2, elasticNetParam = l1 / (l1 + l2)."""
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def tune(spark: SparkSession, split_df: DataFrame, model_path: str, n_trials: int = 5, parallelism: int = 2,
         seed: int = SPLIT_SEED) -> DataFrame:
    """Encode the train rows once, fit one regression per trial, score mean squared error on the eval rows, at most
    ``parallelism`` fits at once; store the best trial's model (lowest loss, ties to the lowest id)."""
    evaluation = eval_rows(split_df)

    with _encoded(train_rows(split_df)) as (encoding, encoded):
        def run(trial):
            trial_id, l1, l2 = trial
            model = _fit_regression(encoding, encoded, *penalty_params(l1, l2))
            loss = predict(model, evaluation, "p").agg(F.avg(F.pow(F.col(LABEL) - F.col("p"), 2))).first()[0]
            return trial_id, l1, l2, loss, model

        with concurrent.futures.ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(run, draw_trials(n_trials, seed)))
    best = min(results, key=lambda r: (float("inf") if r[3] is None else r[3], r[0]))
    save(best[4], model_path)
    rows = [(r[0], float(r[1]), float(r[2]), None if r[3] is None else float(r[3]), r[0] == best[0])
            for r in results]
    return spark.createDataFrame(rows, "trial_id bigint, l1_reg double, l2_reg double, eval_loss double, "
                                       "is_optimal boolean")


# ---------------------------------------------------------------- runs over a folder of landed tables

def _features(spark: SparkSession, folder: str) -> DataFrame:
    from tripkit.sources.tables import read_table

    return feature_table(read_table(spark, folder, "yellow_trips"))


def _trained(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Features, split rows and a freshly trained model, stored and reloaded from the run folder."""
    from tripkit.session import run_folder

    split_df = split(_features(spark, folder))
    path = f"{run_folder(spark, 'tip_model')}/model"
    save(fit(train_rows(split_df)), path)
    return split_df, train_rows(split_df), load(path)


def run_ml_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    from tripkit.session import run_folder
    from tripkit.sources.tables import read_table

    path = f"{run_folder(spark, 'tip_model')}/features"
    return write_feature_table(spark, read_table(spark, folder, "yellow_trips"), "yellow_tripdata_ml", path)


def run_ml_split(spark: SparkSession, folder: str) -> DataFrame:
    return split(_features(spark, folder))


def run_ml_train(spark: SparkSession, folder: str) -> DataFrame:
    _, train, model = _trained(spark, folder)
    return training_summary(model, train)


def run_ml_feature_info(spark: SparkSession, folder: str) -> DataFrame:
    return feature_info(labelled(_features(spark, folder)))


def run_ml_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    split_df, _, model = _trained(spark, folder)
    return evaluate(model, split_df.drop("split"))


def run_ml_predict(spark: SparkSession, folder: str) -> DataFrame:
    split_df, _, model = _trained(spark, folder)
    return predict(model, split_df.drop("split"))


def run_ml_explain(spark: SparkSession, folder: str) -> DataFrame:
    split_df, train, model = _trained(spark, folder)
    return explain(model, train, split_df.drop("split"))


def run_ml_tune(spark: SparkSession, folder: str) -> DataFrame:
    from tripkit.session import run_folder

    path = f"{run_folder(spark, 'tip_model')}/best"
    return tune(spark, split(_features(spark, folder)), path)


ML_FEATURE_TABLE_SQL = """
SELECT CAST(trunc(passenger_count) AS BIGINT) AS passenger_count, trip_distance,
       CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS PULocationID,
       CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS DOLocationID,
       CAST(CAST(payment_type AS BIGINT) AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0
"""

ML_FEATURE_INFO_SQL = """
WITH f AS (
    SELECT CAST(trunc(passenger_count) AS BIGINT) AS passenger_count, trip_distance,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS PULocationID,
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS DOLocationID,
           CAST(CAST(payment_type AS BIGINT) AS VARCHAR) AS payment_type, fare_amount, tolls_amount
    FROM yellow_trips WHERE fare_amount <> 0 AND tip_amount IS NOT NULL),
n AS (
    SELECT 'passenger_count' AS input, CAST(passenger_count AS DOUBLE) AS x FROM f
    UNION ALL SELECT 'trip_distance', trip_distance FROM f
    UNION ALL SELECT 'fare_amount', fare_amount FROM f
    UNION ALL SELECT 'tolls_amount', tolls_amount FROM f),
c AS (
    SELECT 'PULocationID' AS input, PULocationID AS v FROM f
    UNION ALL SELECT 'DOLocationID', DOLocationID FROM f
    UNION ALL SELECT 'payment_type', payment_type FROM f)
SELECT input, MIN(x) AS min, MAX(x) AS max,
       AVG(x) AS mean,
       quantile_disc(x, 0.5) AS median,
       STDDEV_SAMP(x) AS stddev, CAST(NULL AS BIGINT) AS category_count,
       CAST(COUNT(*) - COUNT(x) AS BIGINT) AS null_count
FROM n GROUP BY input
UNION ALL
SELECT input, NULL, NULL, NULL, NULL, NULL, COUNT(DISTINCT v), CAST(COUNT(*) - COUNT(v) AS BIGINT)
FROM c GROUP BY input
"""
