"""The tip model against least squares, its encoding rules, its stored copy and its explanations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripkit.ml import tip_model as tm
from tripkit.session import run_folder
from tripkit.sources.tables import read_table


def _split(spark, folder):
    return tm.split(tm.feature_table(read_table(spark, folder, "yellow_trips")))


def _design(pdf, train_pdf):
    cols = [np.ones(len(pdf))]
    for c in tm.NUMERIC:
        mean = train_pdf[c].astype(float).mean()
        cols.append(pdf[c].astype(float).fillna(mean).to_numpy())
    for c in tm.CATEGORICAL:
        values = sorted(set(train_pdf[c].fillna(tm.NULL_CATEGORY)) | {tm.NULL_CATEGORY})
        v = pdf[c].fillna(tm.NULL_CATEGORY)
        cols += [(v == x).astype(float).to_numpy() for x in values]
    return np.column_stack(cols)


def test_training_error_is_least_squares(spark, sf0001):
    split_df = _split(spark, sf0001)
    train = tm.train_rows(split_df)
    model = tm.fit(train)
    summary = tm.training_summary(model, train).collect()[0]
    pdf = train.toPandas()
    x, y = _design(pdf, pdf), pdf[tm.LABEL].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(np.mean((y - x @ beta) ** 2))
    assert summary.n_train == len(pdf)
    assert summary.train_mse <= 1.001 * best + 1e-12


def test_split_is_reproducible_and_about_80_20(spark, sf001):
    a = _split(spark, sf001)
    b = tm.split(tm.feature_table(read_table(spark, sf001, "yellow_trips").repartition(7)))
    share = a.where(F.col("split") == "train").count() / a.count()
    assert 0.75 <= share <= 0.85
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_is_recovered_and_unseen_values_are_kept(spark):
    # Made-up training rows: the tip is exactly 1 + 0.2 * fare.
    rows = [(1, 1.0 + i % 3, str(1 + i % 4), str(2 + i % 5), "1", float(5 + i), 0.0, 1.0 + 0.2 * (5 + i))
            for i in range(60)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(tm.TABLE_COLUMNS, ["bigint", "double", "string", "string", "string",
                                                                       "double", "double", "double"]))
    train = spark.createDataFrame(rows, schema)
    model = tm.fit(train)
    probe = spark.createDataFrame([(None, None, "999", None, "1", 10.0, 0.0, 3.0)], schema)
    got = tm.predict(model, train.unionByName(probe)).collect()
    assert len(got) == 61
    for r in got[:60]:
        assert abs(r.predicted_tip_amount - r.tip_amount) < 1e-6
    assert got[60].predicted_tip_amount is not None


def test_stored_model_predicts_the_same(spark, sf0001):
    split_df = _split(spark, sf0001)
    model = tm.fit(tm.train_rows(split_df))
    path = f"{run_folder(spark, 'model-test')}/m"
    tm.save(model, path)
    a = tm.predict(model, split_df.drop("split")).select("predicted_tip_amount")
    b = tm.predict(tm.load(path), split_df.drop("split")).select("predicted_tip_amount")
    assert a.exceptAll(b).count() == 0


def test_attributions_add_up_to_the_prediction(spark, sf0001):
    split_df = _split(spark, sf0001)
    train = tm.train_rows(split_df)
    model = tm.fit(train)
    terms = tm.linear_terms(model, train)
    attrs = tm.attribution_columns(terms)
    scored = tm.predict(model, split_df.drop("split"), "p").select(
        "p", sum((attrs[c] for c in tm.FEATURES), F.lit(terms.baseline)).alias("s"))
    worst = scored.agg(F.max(F.abs(F.col("p") - F.col("s")) / F.greatest(F.abs("p"), F.lit(1.0)))).first()[0]
    assert worst < 1e-9
    top = tm.explain(model, train, split_df.drop("split")).select("top_feature_attributions").first()[0]
    assert len(top) == 3 and abs(top[0].attribution) >= abs(top[1].attribution) >= abs(top[2].attribution)


def test_metrics_follow_their_definitions(spark, sf0001):
    split_df = _split(spark, sf0001)
    model = tm.fit(tm.train_rows(split_df))
    rows = split_df.drop("split")
    m = tm.evaluate(model, rows).collect()[0]
    pdf = tm.predict(model, rows).toPandas()
    y, p = pdf[tm.LABEL].to_numpy(), pdf["predicted_tip_amount"].to_numpy()
    assert np.isclose(m.mean_absolute_error, np.mean(np.abs(y - p)), rtol=1e-9)
    assert np.isclose(m.mean_squared_error, np.mean((y - p) ** 2), rtol=1e-9)
    assert np.isclose(m.r2_score, 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rtol=1e-9)
    assert np.isclose(m.explained_variance, 1 - np.var(y - p) / np.var(y), rtol=1e-9)
    ranks = np.sort(np.abs(y - p))
    pos = np.searchsorted(ranks, m.median_absolute_error)
    assert abs(pos - len(y) / 2) <= 0.01 * len(y) + 1


def test_tuning_keeps_exactly_the_best_trial(spark, sf0001):
    path = f"{run_folder(spark, 'tune-test')}/best"
    trials = tm.tune(spark, _split(spark, sf0001), path).collect()
    assert [t.trial_id for t in sorted(trials)] == [1, 2, 3, 4, 5]
    best = [t for t in trials if t.is_optimal]
    assert len(best) == 1 and best[0].eval_loss == min(t.eval_loss for t in trials)
    assert all(0 <= t.l1_reg <= 20 and t.l2_reg in tm.L2_CANDIDATES for t in trials)
    assert tm.load(path) is not None
