"""Test that saved models applied to a later batch match the jobs that fit from scratch."""

import numpy as np
import pytest

from claimspan import cli
from claimspan.llm import model_files, queries, saved_jobs
from claimspan.llm.clustering import Clustering
from claimspan.llm.tables import DOCUMENTS, EMBEDDINGS
from claimspan.llm.toxicity import ToxicityModel
from claimspan.llm.whitening import Centre, Whitening
from claimspan.sources.bundles import DamagedBundle
from tests.llm.support import embeddings
from tests.support import rows, get_sample_data_dir


def write_embeddings_source(spark, source_dir, vectors) -> str:
    embeddings(spark, vectors).write.parquet(str(source_dir / EMBEDDINGS.file_name))
    return str(source_dir)


def test_centroids_saved_via_cli_match_freshly_fitted_assignments(spark, tmp_path):
    source = get_sample_data_dir("sf0.001")
    model_dir = str(tmp_path)
    commands = {job.__name__: job for job in saved_jobs.JOBS}
    cli.main(
        ["train_clustering", "--source", source, "--model", model_dir, "--show", "0"],
        commands,
    )
    expected = rows(
        queries.cluster_embeddings(spark, source), "vec_id", "cluster", "distance"
    )
    assert rows(saved_jobs.assign_clusters(spark, source, model_dir)) == expected


def test_whitens_new_batch_with_saved_centre_and_scale(spark, tmp_path):
    train_vectors = [[3.0, 2.0], [3.0, 0.0], [-1.0, 2.0], [-1.0, 0.0], [3.0, 2.0]]
    train_source = write_embeddings_source(
        spark, tmp_path / "first", enumerate(train_vectors)
    )
    model_dir = str(tmp_path / "model")
    variance_ratios = dict(
        rows(saved_jobs.train_whitening(spark, train_source, model_dir, scale=4))
    )
    assert variance_ratios == pytest.approx({1: 0.8, 2: 0.2})
    edge_case_vectors = [[5.0, 0.5], [1.0], None, [1.0, None], [1.0, 2.0, 3.0]]
    inference_source = write_embeddings_source(
        spark, tmp_path / "later", enumerate(edge_case_vectors)
    )
    projections = dict(
        saved_jobs.project_embeddings(spark, inference_source, model_dir).collect()
    )
    assert projections == {0: pytest.approx([2, -0.5]), 1: pytest.approx([0, -1])}


def test_saved_classifier_redacts_flagged_documents_without_labels(spark, tmp_path):
    source = get_sample_data_dir("sf0.01")
    model_dir = str(tmp_path / "model")
    inference_source = tmp_path / "later"
    assert rows(saved_jobs.train_toxicity(spark, source, model_dir), "toxic") == [
        (0,),
        (1,),
    ]
    DOCUMENTS.read(spark, source).write.parquet(
        str(inference_source / DOCUMENTS.file_name)
    )
    original_texts = dict(rows(DOCUMENTS.read(spark, source), "doc_id", "text"))
    flagged_df = queries.score_toxicity(spark, source).filter("predicted = 1")
    result_rows = saved_jobs.redact_toxic_passages(
        spark, str(inference_source), model_dir
    ).collect()
    max_scores = {
        row.doc_id: max(x.score for x in row.passages)
        for row in result_rows
        if row.passages
    }
    assert max_scores and max_scores == pytest.approx(
        dict(rows(flagged_df, "doc_id", "score")), abs=1e-5
    )
    assert {
        row.doc_id for row in result_rows if row.text != original_texts[row.doc_id]
    } == set(max_scores)
    assert len(result_rows) == len(original_texts)


def test_large_sums_and_empty_models_round_trip(spark, tmp_path):
    model_dir = str(tmp_path)
    centre = Centre(3, np.array([2**80 + 1, -5], object))
    model_files.save_whitening(
        spark, model_dir, Whitening(centre, np.zeros(2), np.zeros((2, 0))), 8
    )
    model_files.save_clustering(
        spark, model_dir, Clustering(np.zeros((0, 64), np.int64)), 8
    )
    model_files.save_toxicity_model(
        spark, model_dir, ToxicityModel(np.zeros(0, np.int64), None, 0.0)
    )
    whitening, scale = model_files.load_whitening(spark, model_dir)
    assert whitening.centre.sums.tolist() == [2**80 + 1, -5]
    assert (whitening.directions.shape, scale) == ((2, 0), 8)
    assert model_files.load_clustering(spark, model_dir)[0].centroids.shape == (0, 64)
    assert model_files.load_toxicity_model(spark, model_dir).rate(["any"])[
        0
    ].tolist() == [0.5]


def test_versions_are_isolated_and_incompatible_or_corrupt_models_are_rejected(
    spark, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    v1_path, _ = (
        model_files.save_clustering(spark, model_dir, Clustering(np.eye(2)), n)
        for n in (1, 2)
    )
    assert [
        model_files.load_clustering(spark, path)[1] for path in (v1_path, model_dir)
    ] == [1, 2]
    with pytest.raises(model_files.WrongModel, match="no whitening model"):
        model_files.load_whitening(spark, v1_path)

    next(tmp_path.glob("clustering-000002/*/part-*")).unlink()
    with pytest.raises(DamagedBundle, match="is missing"):
        model_files.load_clustering(spark, model_dir)

    model_files.save_toxicity_model(
        spark, model_dir, ToxicityModel(np.zeros(0, np.int64), None, 0.0)
    )
    monkeypatch.setitem(model_files.NETWORK_DESIGN, "window_words", 7)
    with pytest.raises(model_files.WrongModel, match="train it again"):
        model_files.load_toxicity_model(spark, model_dir)
