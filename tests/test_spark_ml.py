import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pytest import approx
from tabwright.operators.preparation import prepare_target
from tabwright.plans import prediction, training
from tests.support import INF, NAN, make_numeric_df, to_pandas


@pytest.fixture(scope="module")
def data(spark):
    rng, size = np.random.default_rng(4), 400
    slope, noise = rng.random((2, size))
    target = np.exp(3 * slope + rng.normal(0, 0.2, size))
    df = make_numeric_df(
        spark,
        slope=slope,
        noise=noise,
        gappy=rng.choice([NAN, INF, 1, 2], size),
        y=target,
    )
    return prepare_target(df, "id", ["slope", "noise", "gappy"], "y")


@pytest.fixture(scope="module")
def vectors(data):
    return (
        data.rows()
        .selectExpr("label", "features AS cells")
        .withColumn("features", array_to_vector("cells"))
    )


def test_scoring_job_applies_saved_spark_ml_bundle(spark, data_dir, tables, tmp_path):
    leaderboard = to_pandas(
        training.train_spark_ml_models(
            spark, data_dir, str(tmp_path), trees=15, forest_depth=5
        )
    )
    assert sorted(leaderboard.model_kind) == ["boosted", "forest", "linear"]
    assert leaderboard.r2_normalized.min() > 0.15
    scored = to_pandas(
        prediction.score_test_samples(
            spark, data_dir, model_dir=str(tmp_path / training.BUNDLE_DIR)
        )
    )
    assert set(scored.id) == set(tables["test_samples"].id) and scored.notna().all(
        axis=None
    )
