"""Permutation feature importance: the drop in ROC AUC when a feature's values are shuffled."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.models.forest import ForestSettings, with_probability
from tillwatch.models.stored_forest import StoredForest, churn_vote_share
from tillwatch.models.training_set import TrainingSet
from tillwatch.models.tree_paths import swapped_votes
from tillwatch.operators.evaluation import compute_ranking_metrics
from tillwatch.operators.ordering import with_running_totals
from tillwatch.session import create_local_dataframe


def compute_permutation_importance(
    training: TrainingSet, settings: ForestSettings, shuffles: int
) -> DataFrame:
    """Return each feature's test ROC AUC per permutation and its mean drop from the baseline."""
    spark = training.rows.sparkSession
    test_df = training.rows.where("is_test")
    model = settings.fit(training.where(~col("is_test")))
    feature_names = model.encoder.features
    importances = dict(model.ranked_importances())
    base_auc = lit(
        compute_ranking_metrics(with_probability(test_df, model.forest)).first().roc_auc
    )
    num_merchants = lit(test_df.select("reg_no").distinct().count())

    scored_df = permute_features(
        test_df, len(feature_names), shuffles, settings.seed, model.forest
    )
    aucs = sort_array(collect_list(struct("shuffle", "roc_auc")))["roc_auc"]
    metrics_df = compute_ranking_metrics(scored_df, ["position", "shuffle"])
    feature_aucs_df = metrics_df.groupBy("position").agg(aucs.alias("areas"))
    auc_loss = (
        aggregate("areas", lit(0.0), lambda acc, auc: acc + (base_auc - auc)) / shuffles
    )
    features_df = create_local_dataframe(
        spark,
        (
            (position, name, importances[name])
            for position, name in enumerate(feature_names)
        ),
        "position int, feature string, impurity_importance double",
    )
    return features_df.join(feature_aucs_df, "position", "left").select(
        "feature",
        num_merchants.cast("bigint").alias("test_merchants"),
        base_auc.cast("double").alias("base_auc"),
        when(base_auc.isNotNull(), col("areas")).alias("shuffled_aucs"),
        auc_loss.alias("auc_loss"),
        row_number().over(Window.orderBy(desc(auc_loss), "feature")).alias("place"),
        "impurity_importance",
    )


def permute_features(
    df: DataFrame,
    num_features: int,
    shuffles: int,
    seed: int,
    forest: StoredForest | None = None,
) -> DataFrame:
    """Return each row once per ``shuffle`` and feature ``position``, with that feature permuted.

    Rows are ranked in ``shuffles + 1`` random orderings. Each row in the first ordering is joined
    by rank to a donor row in each of the others, which supplies the replacement values.

    If ``forest`` is given, the output has the predicted ``result`` instead of ``features``. The
    variants of a row are scored together because they share most of their decision path.
    """
    orderings_df = (
        df.select("label", vector_to_array("features").alias("values"))
        .withColumns({"row": monotonically_increasing_id(), "n": lit(1)})
        .withColumn("shuffle", explode(sequence(lit(0), lit(shuffles))))
        .withColumn("lot", xxhash64(lit(seed), "shuffle", "row"))
    )
    ranked_df = with_running_totals(orderings_df, ["shuffle"], ["lot", "row"], ["n"])
    base_df = ranked_df.where(col("shuffle") == 0).select("n_so_far", "label", "values")
    donor_df = ranked_df.where(col("shuffle") > 0).select(
        "n_so_far", "shuffle", "values"
    )
    pairs_df = base_df.join(donor_df.withColumnRenamed("values", "given"), "n_so_far")
    position = col("position")
    positions = explode(sequence(lit(0), lit(num_features - 1)))
    if forest:
        add_votes = partial(swapped_votes, col("values"), col("given"))
        probability = churn_vote_share(col("votes"), position).alias("result")
        votes_df = forest.with_votes(pairs_df, add_votes, "votes").withColumn(
            "position", positions
        )
        return votes_df.select("position", "shuffle", "label", probability)

    prefix = F.slice("values", 1, position)
    suffix = F.slice("values", position + 2, num_features)
    permuted_values = concat(prefix, F.slice("given", position + 1, 1), suffix)
    features = array_to_vector(permuted_values).alias("features")
    return pairs_df.withColumn("position", positions).select(
        "position", "shuffle", "label", features
    )
