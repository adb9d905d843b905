"""End-to-end tests for training, scoring and model experiments, evaluated on held-out merchants."""

import math
import shutil
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import collect_column, write_tables
from tests.comparison import connect_duckdb
from tillwatch import jobs
from tillwatch.jobs.training_sql import TRAINING_FEATURES
from tillwatch.models.forest import ChurnModel, ForestSettings
from tillwatch.plans import features_sql
from tillwatch.sources.profile_export_sql import ACCEPTED_PROFILES_SQL
from tillwatch.sources.stored_table import read_published


def reference_roc_auc(rows, score_col="result"):
    churned, retained = (
        np.array([r[score_col] for r in rows if r.label == label]) for label in (1, 0)
    )
    return (np.sign(churned[:, None] - retained).mean() + 1) / 2


def reference_risk_grade(score):
    return (
        None
        if score is None
        else sum(score >= threshold for threshold in (0, 0.15, 0.35, 0.5, 1))
    )


@pytest.fixture(scope="module")
def labelled(sample):
    """Return the merchant key and label of every training row."""
    return [row[:2] for row in connect_duckdb(sample).sql(TRAINING_FEATURES).fetchall()]


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    """Run the training job once and return its output directory and metrics."""
    output_dir = tmp_path_factory.mktemp("training")
    return (
        output_dir,
        jobs.training_job(
            spark, sample, "20201201", f"{output_dir}/model", output_dir
        ).collect(),
    )


@pytest.fixture(scope="module")
def model_dir(trained):
    return f"{trained[0]}/model"


def assert_valid_holdout(rows, labelled):
    """Assert that the split keeps every row and is grouped by merchant, then return the test rows."""
    test_rows = [row for row in rows if row.is_test]
    test_keys = {row.reg_no for row in test_rows}
    assert sorted(row[:2] for row in rows) == sorted(labelled)
    assert len(test_keys) == math.ceil(3 * len(dict(labelled)) / 10)
    assert all(
        row.reg_no not in test_keys and set(row[3:]) == {None}
        for row in rows
        if not row.is_test
    )
    return test_rows


def test_training_evaluates_five_splits_and_writes_metrics(spark, trained, labelled):
    output_dir, metrics = trained
    assert sorted(row.idx for row in metrics) == [0, 1, 2, 3, 4]
    assert {row.test_merchants for row in metrics} == {
        math.ceil(len(dict(labelled)) / 10)
    }
    assert fmean(row.roc_auc_at_cutoff for row in metrics) > 0.62
    assert list((output_dir / "model_result_20201201").glob("*.csv"))
    churn_flags = collect_column(
        read_published(spark, f"{output_dir}/unlabelled_profiles"), "churn_yn"
    )
    assert churn_flags and not {"Y", "N"} & set(churn_flags)


def test_training_requires_both_classes(spark, tmp_path):
    source = write_tables(
        tmp_path / "tables",
        profile_train=[
            {"reg_no": "1", "churn_yn": "N"},
            {"reg_no": "1", "churn_yn": "y"},
        ],
        merchants=[{"reg_no": "1", "dbr_new_svr_code": "01"}],
        category_codes=[{"map_cd": "01", "map_gubun": "V", "cd_lv2_nm": "food"}],
    )
    with pytest.raises(ValueError, match="both churned and retained"):
        jobs.training_job(spark, source, model_dir=f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize("job", [jobs.monthly_scoring_job, jobs.grade_distribution_job])
def test_invalid_month_is_rejected_before_any_io(spark, tmp_path, job):
    with pytest.raises(ValueError, match="yyyyMM"):
        job(spark, f"{tmp_path}/no tables", "202013", f"{tmp_path}/no model", tmp_path)
    assert not list(tmp_path.iterdir())


def test_grade_distribution_job_scores_every_eligible_export_row(
    spark, sample, model_dir, tmp_path
):
    grades = sorted(
        jobs.grade_distribution_job(
            spark, sample, "202010", model_dir, tmp_path
        ).collect()
    )
    active_sql = features_sql.ACTIVE_SCORING_FEATURES.replace(
        "profile_score", f"({ACCEPTED_PROFILES_SQL})"
    )
    total = len(connect_duckdb(sample).sql(active_sql).fetchall())

    assert sum(row.scored_rows for row in grades) == total
    assert all(
        row.total_rows == total and row.share == row.merchants / total for row in grades
    )
    assert (
        max(grades, key=lambda row: row.scored_rows).grade == 1 and grades[3].grade == 4
    )
    bin_counts = collect_column(
        read_published(spark, f"{tmp_path}/score_histogram"), "n"
    )
    assert len(bin_counts) == 10 and sum(bin_counts) == total


def test_promotion_requires_better_model_and_is_idempotent(
    spark, sample, tmp_path, monkeypatch
):
    model_dir = f"{tmp_path}/model"
    weak_settings = ForestSettings(trees=1, max_depth=0)
    strong_settings = ForestSettings(trees=20, max_depth=6)
    jobs.refit_model(spark, sample, model_dir, weak_settings)

    def run_promotion(run_date, settings):
        rows = jobs.model_promotion_job(
            spark, sample, run_date, model_dir, settings
        ).collect()
        return sorted(rows), ChurnModel.load(spark, model_dir).forest.getMaxDepth()

    (tied_candidate, incumbent), depth = run_promotion("20201101", weak_settings)
    assert tied_candidate.f1_score == incumbent.f1_score and (
        tied_candidate.in_service,
        depth,
    ) == (False, 0)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ChurnModel, "save", lambda *_: 1 / 0)
        run_promotion("20201201", strong_settings)
    assert ChurnModel.load(spark, model_dir).forest.getMaxDepth() == 0
    (candidate, incumbent), depth = run_promotion("20201201", strong_settings)
    assert (candidate.in_service, incumbent.in_service, depth) == (True, False, 6)
    assert (
        candidate.roc_auc > 0.68
        and candidate.tp + candidate.fn == incumbent.tp + incumbent.fn
    )

    jobs.restore_previous_model(spark, model_dir)
    assert run_promotion("20201201", strong_settings) == ([candidate, incumbent], 0)
