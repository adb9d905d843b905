"""End-to-end job tests that train small forests through the large-dataset code path."""

import pytest

from tests.builders import collect_column, make_sale_row, write_tables
from tillwatch import jobs
from tillwatch.models.forest import ChurnModel, ForestSettings
from tillwatch.models.lean_forest import LeanForestClassifier
from tillwatch.models.training_set import TrainingSet
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.schemas import PROFILE_SCHEMA
from tillwatch.streaming import feeds, risk

FOREST_SETTINGS = ForestSettings(trees=10, max_depth=2)

# Synthetic merchants: every fourth one churns and has lower measures than all retained merchants.
CHURN_BY_MERCHANT = {f"{i:010d}": i % 4 == 0 for i in range(1, 201)}
NUMERIC_COLUMNS = [
    field.name for field in PROFILE_SCHEMA if field.dataType.typeName() != "string"
]


@pytest.fixture(scope="module", autouse=True)
def every_set_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillwatch.models.forest.MLLIB_ROWS", 0)
        patch.setattr(LeanForestClassifier, "fit", None)
        yield


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    profiles = [
        dict.fromkeys(NUMERIC_COLUMNS, 1 if churned else 9)
        | {"reg_no": key, "churn_yn": "NY"[churned]}
        for key, churned in CHURN_BY_MERCHANT.items()
    ]
    csv_rows = [
        PROFILE_SCHEMA.names,
        *([str(p.get(name, "")) for name in PROFILE_SCHEMA.names] for p in profiles),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        profile_train=profiles,
        profile_score=profiles,
        profile_export=[
            {"file_name": "export.csv", "line_no": line_no, "line": ",".join(fields)}
            for line_no, fields in enumerate(csv_rows, start=1)
        ],
        merchants=[
            {"reg_no": key, "dbr_new_svr_code": "01", "dbr_cflag": "1"}
            for key in CHURN_BY_MERCHANT
        ],
        category_codes=[{"map_cd": "01", "map_gubun": "V", "cd_lv2_nm": "food"}],
        online_daily=[make_sale_row(key=key) for key in CHURN_BY_MERCHANT],
    )


@pytest.fixture(scope="module")
def model(spark, source):
    return FOREST_SETTINGS.fit(
        TrainingSet.whole(Inputs(spark, source).training_features())
    )


@pytest.fixture(scope="module")
def model_dir(spark, model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path


def test_grade_distribution_job_scores_profile_export(
    spark, source, model_dir, tmp_path
):
    grades_df = jobs.grade_distribution_job(
        spark, source, "202010", model_dir, tmp_path
    )
    assert sum(collect_column(grades_df, "scored_rows")) == len(CHURN_BY_MERCHANT)
    assert sum(collect_column(grades_df.where("grade >= 3"), "scored_rows")) == sum(
        CHURN_BY_MERCHANT.values()
    )


def test_better_forest_is_promoted(spark, source, tmp_path):
    jobs.refit_model(
        spark, source, str(tmp_path), ForestSettings(trees=10, max_depth=0)
    )
    rows = jobs.model_promotion_job(
        spark, source, "20201201", str(tmp_path), FOREST_SETTINGS
    ).collect()
    results_by_model = {row.model: (row.f1_score, row.in_service) for row in rows}
    assert results_by_model == {"candidate": (1, True), "incumbent": (0, False)}
    assert (
        ChurnModel.load(spark, str(tmp_path)).forest.max_depth
        == FOREST_SETTINGS.max_depth
    )


def test_promotion_job_builds_features_once(
    spark, source, model, tmp_path, monkeypatch
):
    jobs.refit_model(
        spark, source, str(tmp_path), ForestSettings(trees=10, max_depth=0)
    )
    feature_dfs = []
    original_training_features = Inputs.training_features

    def spy_training_features(inputs):
        feature_dfs.append(original_training_features(inputs))
        return feature_dfs[-1]

    monkeypatch.setattr(Inputs, "training_features", spy_training_features)
    jobs.model_promotion_job(spark, source, "20201201", str(tmp_path), FOREST_SETTINGS)
    promoted = ChurnModel.load(spark, str(tmp_path))
    assert sorted(promoted.forest.nodes.collect()) == sorted(
        model.forest.nodes.collect()
    )
    assert len(feature_dfs) == 1


def test_monthly_scoring_job_flags_churners(spark, source, model_dir, tmp_path):
    rows = jobs.monthly_scoring_job(
        spark, source, "202011", model_dir, tmp_path
    ).collect()
    assert sorted((row.reg_no, row.grade >= 3) for row in rows) == list(
        CHURN_BY_MERCHANT.items()
    )


def test_reloaded_forest_produces_same_scores(spark, source, model, model_dir):
    scored_df = model.score(Inputs(spark, source).scoring_features(), "before")
    loaded = ChurnModel.load(spark, model_dir)
    rows = loaded.score(scored_df.select(scored_df.columns[::-1]), "after").collect()
    assert len(rows) == len(CHURN_BY_MERCHANT) and all(
        row.before == row.after for row in rows
    )
    assert loaded.ranked_importances() == model.ranked_importances()


def test_streaming_scoring_flags_churners(spark, source, model_dir, tmp_path):
    Inputs(spark, source).table("profile_score").write.parquet(
        f"{tmp_path}/profile_score"
    )
    landing = feeds.Landing(str(tmp_path))
    table_dir = f"{tmp_path}/scores"
    risk.start_profile_scoring(
        spark, landing, table_dir, source, model_dir
    ).awaitTermination()
    rows = risk.read_profile_scores(spark, table_dir).collect()
    assert sorted((row.reg_no, row.grade >= 3) for row in rows) == list(
        CHURN_BY_MERCHANT.items()
    )
