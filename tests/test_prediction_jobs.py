"""Test the prediction jobs against a single-machine reference evaluation of the saved models."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tabwright.plans import delivery_scoring, prediction
from tabwright.schema import TARGETS
from tabwright.sources.bundles import IncompleteBundleError, load_bundle
from tests.brute_force import (
    MODEL_KINDS,
    SavedModel,
    regression_metrics,
    judged_lines,
    parse_files,
)
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_json,
    read_json_folder,
    replace_tables,
    to_pandas,
)

CLASSIC = MODEL_KINDS[:3]
NETWORKS = MODEL_KINDS[3:]
MODEL_KEYS = ["target_name", "model_kind"]


def expected_predictions(
    tables, table_name: str, kinds=MODEL_KINDS, own_fill: bool = False
) -> pd.DataFrame:
    samples, parts = tables[table_name], []
    for target, kind in itertools.product(TARGETS, kinds):
        model = SavedModel(tables, target, kind)
        part = samples[["id", "site_id"]].assign(target_name=target, model_kind=kind)
        if target in samples:
            part["true_original"] = samples[target].where(np.isfinite(samples[target]))
            part["true_normalized"] = model.labels(samples)
        part["predicted_normalized"] = model.output(model.inputs(samples, own_fill))
        parts.append(
            part.assign(predicted_original=model.restore(part.predicted_normalized))
        )
    return pd.concat(parts, ignore_index=True)


def summarize_groups(pdf: pd.DataFrame, keys: list[str], agg_fn) -> pd.DataFrame:
    return pd.DataFrame(
        [
            {**dict(zip(keys, key)), **agg_fn(group)}
            for key, group in pdf.groupby(keys, dropna=False)
        ]
    )


def accuracy(group: pd.DataFrame, space: str = "original") -> dict:
    return {
        "n": len(group),
        **regression_metrics(group[f"true_{space}"], group[f"predicted_{space}"]),
    }


@pytest.fixture(scope="module")
def on_test(tables):
    return expected_predictions(tables, "test_samples")


@pytest.fixture(scope="module")
def on_holdout(tables):
    return expected_predictions(tables, "holdout_samples").dropna(
        subset="true_original"
    )


def filter_x11(pdf: pd.DataFrame, *kinds: str) -> pd.DataFrame:
    return pdf[(pdf.target_name == "x11_mean") & pdf.model_kind.isin(kinds)]


def test_score_test_samples(spark, data_dir, on_test, tmp_path):
    expected = {"id": filter_x11(on_test, "linear")["id"].to_numpy()}
    for kind, space in itertools.product(CLASSIC, ("normalized", "original")):
        expected[f"{kind}_{space}"] = filter_x11(on_test, kind)[
            f"predicted_{space}"
        ].to_numpy()
    assert_same_rows(
        prediction.score_test_samples(spark, data_dir, str(tmp_path)),
        pd.DataFrame(expected),
    )
    assert_same_rows(
        read_csv_folder(tmp_path / "combined"),
        pd.DataFrame(expected).filter(regex="^id|original"),
    )
    for report in read_json_folder(tmp_path / "statistics"):
        model_rows = filter_x11(on_test, report["model_kind"])[
            ["id", "predicted_normalized", "predicted_original"]
        ]
        assert_same_rows(read_csv_folder(tmp_path / report["model_kind"]), model_rows)
        assert (report["n"], report["mean"]) == (
            len(model_rows),
            approx(model_rows.predicted_original.mean()),
        )


def test_evaluate_holdout_samples(spark, data_dir, tables, on_holdout, tmp_path):
    eval_rows = filter_x11(on_holdout, *CLASSIC).dropna(subset="true_normalized")
    expected = pd.concat(
        summarize_groups(
            eval_rows,
            ["model_kind"],
            lambda group, space=space: {"space": space, **accuracy(group, space)},
        )
        for space in ("normalized", "original")
    )
    best = expected[expected.space == "original"].nlargest(1, "r2").iloc[0]
    actual = prediction.evaluate_holdout_samples(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual, expected.assign(is_best=expected.model_kind == best.model_kind)
    )
    assert read_json(tmp_path / "metrics.json")[best.model_kind]["original"][
        "r2"
    ] == approx(best.r2)
    labelled_count = len(filter_x11(on_holdout, "linear"))
    assert read_json(tmp_path / "labels.json") == {
        "unlabelled_rows": len(tables["holdout_samples"]) - labelled_count,
        "out_of_domain_labels": dict.fromkeys(CLASSIC, labelled_count - best.n),
    }


def test_scores_without_metrics_when_target_column_is_missing(
    spark, small_dir, tmp_path
):
    unlabelled = pq.read_table(f"{small_dir}/test_samples.parquet")
    input_dir = replace_tables(small_dir, tmp_path / "data", holdout_samples=unlabelled)
    assert (
        prediction.evaluate_holdout_samples(spark, input_dir, str(tmp_path)).count()
        == 0
    )
    assert len(read_csv_folder(tmp_path / "combined")) == unlabelled.num_rows
    assert not (tmp_path / "metrics.json").exists()


def test_score_with_network(spark, data_dir, on_test, tmp_path):
    expected = filter_x11(on_test, "network")[["id", "predicted_original"]].set_axis(
        ["id", "x11_mean"], axis=1
    )
    assert_same_rows(
        prediction.score_with_network(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(read_csv_folder(tmp_path / "predictions"), expected)
    assert (
        read_csv_folder(tmp_path / "examples")["id"].tolist()
        == sorted(expected["id"])[:5]
    )
    [report] = read_json_folder(tmp_path / "statistics")
    assert (report["std"], report["target"]["log_kind"]) == (
        approx(expected.x11_mean.std(ddof=0)),
        "log1p",
    )


def test_scoring_with_saved_fill_value(spark, data_dir, tables):
    samples = tables["test_samples"]
    expected = samples[["id"]].assign(
        x11_mean=SavedModel(tables, "x11_mean", "network").predict(
            samples, own_fill=True
        )
    )
    assert_same_rows(
        prediction.score_with_network(spark, data_dir, saved_fill=True), expected
    )


def test_score_networks_all_targets(spark, data_dir, tables, tmp_path):
    expected = expected_predictions(tables, "test_samples", NETWORKS, own_fill=True)
    actual = prediction.score_networks_all_targets(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual,
        expected[["id", *MODEL_KEYS]].assign(prediction=expected.predicted_original),
    )
    assert len(list(tmp_path.glob("predictions.parquet/target_name=*"))) == 6


def test_prediction_statistics(spark, data_dir, tables, on_test):
    stats = on_test.groupby(MODEL_KEYS, as_index=False).predicted_original.agg(
        n="size",
        mean="mean",
        std=lambda values: values.std(ddof=0),
        min_value="min",
        max_value="max",
    )
    expected = stats.merge(
        tables["saved_models"][[*MODEL_KEYS, "target_mean", "target_scale"]]
    )
    assert_same_rows(prediction.prediction_statistics(spark, data_dir), expected)


def test_prediction_histograms_and_box_statistics(spark, data_dir, on_test):
    histograms = to_pandas(
        prediction.prediction_histograms(spark, data_dir)
    ).sort_values("bin_no")
    box_stats = to_pandas(
        prediction.prediction_box_statistics(spark, data_dir)
    ).set_index("model_kind")
    for kind in CLASSIC:
        values = filter_x11(on_test, kind).predicted_original
        bins = histograms[histograms.model_kind == kind]
        counts, edges = np.histogram(values, 30)
        assert (bins.n.tolist(), bins.upper_edge.tolist()) == (
            counts.tolist(),
            approx(edges[1:]),
        )
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        expected = [
            len(values),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            len(values) - len(inliers),
        ]
        assert box_stats.loc[kind].tolist() == approx(expected)


def test_preview_predictions(spark, data_dir, on_holdout):
    preview = (
        filter_x11(on_holdout, "network").query("true_original > -1").nsmallest(5, "id")
    )
    expected = {
        "id": preview["id"],
        "actual": preview.true_original.clip(0, 1e6),
        "predicted": preview.predicted_original,
    }
    assert_same_rows(
        prediction.preview_predictions(spark, data_dir),
        pd.DataFrame({"place": range(1, 6), **expected}),
    )


def test_predicted_versus_actual(spark, data_dir, on_holdout):
    expected = on_holdout[on_holdout.model_kind.isin(CLASSIC)].drop(columns="site_id")
    assert_same_rows(prediction.predicted_versus_actual(spark, data_dir), expected)


def test_evaluate_saved_networks(spark, data_dir, tables):
    def compute_metrics(group: pd.DataFrame) -> dict:
        labels = group.true_original.clip(0, 1e6)
        num_clipped = (labels != group.true_original).sum()
        return {
            "n": len(group),
            "clipped_labels": num_clipped,
            **regression_metrics(labels, group.predicted_original),
        }

    rows = expected_predictions(tables, "train_samples", NETWORKS, own_fill=True).query(
        "true_original > -1"
    )
    assert_same_rows(
        prediction.evaluate_saved_networks(spark, data_dir),
        summarize_groups(rows, MODEL_KEYS, compute_metrics),
    )


def test_predict_all_targets_uses_best_model_per_target(
    spark, data_dir, on_test, on_holdout, tmp_path
):
    ranked = summarize_groups(on_holdout, MODEL_KEYS, accuracy)
    ranked["place"] = ranked.groupby("target_name").r2.rank("first", ascending=False)
    assert_same_rows(prediction.best_model_per_target(spark, data_dir), ranked)

    best_models = ranked[ranked.place == 1]
    wide = on_test.merge(best_models[MODEL_KEYS]).pivot(
        index="id", columns="target_name", values="predicted_original"
    )
    assert_same_rows(
        prediction.predict_all_targets(spark, data_dir, str(tmp_path)),
        wide[list(TARGETS)].reset_index(),
    )
    assert_same_rows(read_csv_folder(tmp_path / "chosen_models"), best_models)


def test_predict_all_targets_requires_every_model(spark, small_dir, tmp_path):
    models = pq.read_table(f"{small_dir}/saved_models.parquet").filter(
        pc.field("target_name") != "x18_mean"
    )
    with pytest.raises(IncompleteBundleError) as exc_info:
        prediction.predict_all_targets(
            spark, replace_tables(small_dir, tmp_path, saved_models=models)
        )
    assert exc_info.value.gaps == [
        f"x18_mean has no {kind} model" for kind in MODEL_KINDS
    ]


def test_prediction_series_assigns_row_numbers_by_id(spark, data_dir, on_test):
    rows = on_test[
        (on_test.target_name == "x11_mean") & on_test.model_kind.isin(CLASSIC)
    ]
    expected = rows.assign(
        row_no=rows["id"].rank(method="dense") - 1, prediction=rows.predicted_original
    )
    actual = prediction.prediction_series(spark, data_dir)
    assert_same_rows(actual, expected[["model_kind", "row_no", "id", "prediction"]])


def test_csv_deliveries_are_imputed_scored_and_evaluated_per_file(
    spark, data_dir, tables, tmp_path
):
    # Add a synthetic file with no feature columns.
    id_only = pd.DataFrame(
        {
            "line_id": [-1, -2],
            "file_name": "bare.csv",
            "line_no": [1, 2],
            "line_text": ["id", "1"],
        }
    )
    lines = pd.concat([tables["csv_lines"], id_only], ignore_index=True)
    input_dir = replace_tables(data_dir, tmp_path / "data", csv_lines=pa.table(lines))
    output_dir = tmp_path / "out"
    actual = to_pandas(
        delivery_scoring.score_csv_deliveries(spark, input_dir, str(output_dir))
    )
    metrics = {
        (row["file_name"], row["target_name"]): row
        for row in read_json_folder(output_dir / "metrics")
    }
    accepted, rejected = judged_lines(tables["csv_lines"])
    headers = {
        name: [column.lower() for column in header]
        for name, header, _ in parse_files(lines)
    }
    assert set(metrics) == {
        (name, target)
        for name in headers
        for target in TARGETS
        if target in headers[name]
    }
    expected = []
    for (name, samples), kind in itertools.product(
        accepted.groupby("file_name"), MODEL_KINDS[:4]
    ):
        features = np.stack(samples.features)
        fill_value = np.median(features[np.isfinite(features)])
        part = samples[["file_name", "line_no"]].assign(
            model_kind=kind, id=samples["id"], fill_value=fill_value
        )
        for target in TARGETS:
            model = SavedModel(tables, target, kind)
            part[target] = model.restore(
                model.output(np.where(np.isfinite(features), features, fill_value))
            )
            if (has_label := ~np.isnan(model.labels(samples))).sum() > 1:
                recomputed = {
                    "n": has_label.sum(),
                    **regression_metrics(
                        samples[target][has_label], part[target][has_label]
                    ),
                }
                assert metrics[name, target]["models"][kind]["original"] == approx(
                    recomputed
                )
        expected.append(part)
    assert_same_rows(actual, pd.concat(expected))
    written = pd.concat(
        map(read_csv_folder, output_dir.glob("predictions/file_name=*/model_kind=*"))
    )
    assert_same_rows(written, actual[["id", *TARGETS]])
    assert len(pd.read_parquet(output_dir / "quarantine.parquet")) == len(rejected)


def test_errors_by_site(spark, data_dir, on_holdout):
    def compute_metrics(group: pd.DataFrame) -> dict:
        return {
            "mean_error": (group.predicted_original - group.true_original).mean(),
            **accuracy(group),
        }

    expected = summarize_groups(
        filter_x11(on_holdout, "boosted"), ["site_id"], compute_metrics
    )
    actual = prediction.errors_by_site(spark, data_dir)
    assert_same_rows(
        actual, expected[["site_id", "n", "mean_error", "rmse", "mae", "r2"]]
    )


def test_network_evaluation_uses_one_matmul_per_layer(spark, small_dir, monkeypatch):
    [model] = load_bundle(spark, small_dir, ["x11_mean"], ["network"])
    # Clear the split weights so that the path using three matrix multiplications per layer would fail.
    vars(model.predictor)["_split_weights"] = None
    monkeypatch.setattr(prediction, "load_bundle", lambda *_: [model])
    [metrics] = prediction.evaluate_saved_networks(spark, small_dir).collect()
    assert metrics.n > 0 and np.isfinite(metrics.rmse)
