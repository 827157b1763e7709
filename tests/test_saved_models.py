"""Test that saved trees and forests reproduce their scores using only the model directory."""

import shutil
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from claimspan import plans
from claimspan.models.forest import Forest
from claimspan.models.saved import SavedModel, save_model
from claimspan.models.tree import Tree
from claimspan.plans.prediction.saved import (
    score_cohort,
    score_and_select_top,
    train_models,
)
from claimspan.runtime import create_small_dataframe
from claimspan.sources.bundles import DamagedBundle
from claimspan.sources.tables import MissingColumnsError
from tests.planted import (
    SCHEMA,
    compute_roc_auc,
    generate_labeled_records,
    make_training_set,
)
from tests.support import rows, get_sample_data_dir, read_report_lines


@pytest.fixture(scope="module")
def by_trade(spark, tmp_path_factory) -> str:
    """Return the path of a saved tree fitted on two industries with 20% and 100% positive labels."""
    records = [{"trade": "031", "label": int(n < 2)} for n in range(10)]
    records += [{"trade": "it's ${odd}", "label": 1}] * 10
    training_records = [
        {"ssn_id": n, "shift": "1", **record} for n, record in enumerate(records)
    ]
    model_dir = str(tmp_path_factory.mktemp("tree"))
    save_model(spark, Tree.fit(make_training_set(spark, training_records)), model_dir)
    return model_dir


@pytest.mark.parametrize(
    "fit", [Tree.fit, lambda training_set: Forest.fit(training_set, trees=20)]
)
def test_loaded_model_reproduces_scores_in_new_session(spark, tmp_path, fit):
    model = fit(make_training_set(spark, generate_labeled_records(400)))
    save_model(spark, model, str(tmp_path))
    records = [
        *generate_labeled_records(200, seed=1),
        {"ssn_id": 200, "trade": "unseen"},
    ]
    expected = rows(
        model.score(create_small_dataframe(spark, records, SCHEMA)),
        "ssn_id",
        "predict_score",
    )
    new_session = spark.newSession()
    unlabeled_df = create_small_dataframe(new_session, records, SCHEMA).select(
        "y", "x", "shift", "trade", "ssn_id"
    )
    scores_df = SavedModel.load(new_session, str(tmp_path)).score(unlabeled_df)
    assert dict(rows(scores_df, "ssn_id", "predict_score")) == pytest.approx(
        dict(expected), abs=1e-12
    )
    assert len({score for _, score in expected}) > 5


def test_score_cohort_scores_feature_file_and_selects_top_fraction(
    spark, by_trade, tmp_path
):
    lines = [
        "9,a,031,1,NA,1",
        "10,a,031,1,,2.5",
        "3,a,it's ${odd},2,0,0",
        "11,a,31,NA,0,0",
    ]
    header = "ssn_id,cohort,trade,shift,x,y"
    other_cohort_line = "1,b,031,1,0,0"
    (tmp_path / "rows.csv").write_text("\n".join([header, *lines, other_cohort_line]))
    paths = by_trade, str(tmp_path / "rows.csv"), str(tmp_path)
    assert rows(score_cohort(spark, *paths, cohort="a", share=0.5).drop("cohort")) == [
        (3, 1, 1.0, 1, True),
        (9, 0, 0.2, 2, True),
        (10, 0, 0.2, 3, False),
        (11, 2, 0.2, 4, False),
    ]
    assert sorted(read_report_lines(tmp_path / "selected")) == [
        "3,1",
        "9,2",
        "ssn_id,score_rank",
    ]
    assert len(read_report_lines(tmp_path / "scores")) == 5


def test_saved_pipeline_loads_as_standard_pipeline_model(spark, by_trade):
    pipeline = PipelineModel.load(f"{by_trade}/model-000001/pipeline")
    predictions_df = pipeline.transform(
        create_small_dataframe(spark, [{"trade": "031"}], SCHEMA)
    )
    assert list(predictions_df.first().probability) == [0.8, 0.2]


def test_scoring_error_lists_missing_feature_columns(spark, by_trade):
    with pytest.raises(MissingColumnsError, match="shift, y"):
        score_and_select_top(
            by_trade, create_small_dataframe(spark, [], SCHEMA).drop("shift", "y")
        )


@pytest.mark.parametrize("part", ["pipeline/stages/2_*/data/part-*", "manifest.json"])
def test_load_error_names_missing_model_file(spark, by_trade, tmp_path, part):
    missing_file = next(
        Path(shutil.copytree(by_trade, tmp_path / "copy")).glob(f"model-*/{part}")
    )
    missing_file.unlink()
    with pytest.raises(DamagedBundle, match=f"{missing_file.name} is missing"):
        SavedModel.load(spark, str(tmp_path / "copy"))


def test_score_saved_models_preserves_scores_and_selects_top_decile(spark, tmp_path):
    scores_df = plans.score_saved_models(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    )
    for model_name, min_auc in [("DT", 0.58), ("RF", 0.7)]:
        model_scores_df = scores_df.filter(scores_df.model == model_name)
        ranked = sorted(
            model_scores_df.collect(), key=lambda row: (-row.predict_score, row.ssn_id)
        )
        assert [row.score_rank for row in ranked] == list(range(1, len(ranked) + 1))
        assert [row for row in ranked if row.selected] == ranked[: len(ranked) // 10]
        assert (
            max(abs(row.predict_score - row.score_before_save) for row in ranked)
            < 1e-12
        )
        assert (
            len(read_report_lines(tmp_path / model_name / "selected"))
            == 1 + len(ranked) // 10
        )
        assert compute_roc_auc(model_scores_df) > min_auc


def test_retraining_saves_new_version_that_scores_saved_model_table(spark, tmp_path):
    source = get_sample_data_dir("sf0.01")
    table_path = str(tmp_path / "model_table")
    spells_df = plans.build_model_table(spark, source, str(tmp_path))
    for version in (1, 2):
        saved_models_df = train_models(
            spark, source, str(tmp_path), models=["DT"], model_table=table_path
        )
        assert rows(saved_models_df) == [("DT", f"{tmp_path}/DT/model-00000{version}")]
    scores_df = score_cohort(spark, str(tmp_path / "DT"), table_path, cohort="cohort2")
    assert rows(scores_df, "ssn_id") == rows(
        spells_df.filter("cohort = 'cohort2'"), "ssn_id"
    )


def test_empty_training_set_produces_no_scores(spark, empty_source):
    assert rows(plans.score_saved_models(spark, empty_source)) == []
