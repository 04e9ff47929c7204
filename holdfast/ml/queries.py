"""Churn modelling queries, each run against a directory of extracts or a data lake.

Queries that write output take an ``output_dir`` or ``model_dir``, which defaults to a new directory
in the session's shared scratch space. Queries that evaluate predictions read the table at
``predictions_dir``; if it is omitted, they evaluate the rule-based baseline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import with_columns, literal
from holdfast.history.point_in_time import month_ends
from holdfast.ml import exploration, features, labels, predictions, scoring, selection
from holdfast.ml.dataset import Dataset, build_model_inputs
from holdfast.ml.early_warning import train_early_warning_model
from holdfast.ml.training import train
from holdfast.operators.sets import create_literal_df
from holdfast.session import materialize, new_scratch_dir
from holdfast.settings import AS_OF
from holdfast.sources import files
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.risk import build_feature_table


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned and retained customer counts with balanced class weights."""
    return labels.compute_class_balance(
        labels.recorded_labels(Warehouse.open(spark, data_dir))
    )


def rule_churn_labels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return rule-based churn probabilities and labels, for use when no outcome is recorded."""
    labelled_df = labels.with_rule_label(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )
    return labelled_df.selectExpr(
        "unified_customer_id", "rule_probability", "churn_probability", "rule_label"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers 80/20 into training and test sets, stratified by churn label."""
    return labels.with_split(
        labels.recorded_labels(Warehouse.open(spark, data_dir))
    ).drop("fold")


def feature_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise the missing values, mean, spread, range and exact quartiles of each numeric feature."""
    return exploration.summary(Warehouse.open(spark, data_dir, as_of).customer_features)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute five approximate percentiles for each numeric feature."""
    return exploration.approximate_quantiles(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute histograms of nine features, grouped by churn label."""
    return exploration.histograms(_load_labelled_features(spark, data_dir, as_of))


def feature_boxplots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute box plot statistics for eight features, grouped by churn label."""
    return exploration.compute_boxplot_stats(
        _load_labelled_features(spark, data_dir, as_of)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the churn label."""
    return exploration.compute_correlations(
        _load_labelled_features(spark, data_dir, as_of)
    )


def engineered_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the twelve interaction and decline features."""
    return _select_engineered_features(
        spark, data_dir, as_of, *features.ENGINEERED_FEATURES
    )


def one_hot_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """One-hot encode the geography and tenure buckets."""
    return features.one_hot_encode_buckets(
        Warehouse.open(spark, data_dir, as_of).contacted_customers
    )


def iqr_capped_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cap outliers in eight features, writing the IQR fences and outlier counts to ``ml.feature_fences``."""
    features_df = materialize(
        _select_engineered_features(spark, data_dir, as_of, *features.CAPPED_INPUTS)
    )
    fences = features.fit_fences(features_df)
    Lake(spark, output_dir).overwrite(
        "ml", "feature_fences", features.summarize_outliers(features_df, fences)
    )
    return features.cap_outliers(features_df, fences)


def scaled_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Impute and robust-scale the 35 model inputs, writing the scaling parameters to ``ml.feature_scaling``."""
    imputed_df = materialize(
        features.fill_missing_values(
            _select_engineered_features(spark, data_dir, as_of, *features.MODEL_INPUTS)
        )
    )
    scaling = features.fit_scaling(imputed_df)
    if scaling:
        records = (
            {"position": position, "feature": name, "median": median, "spread": spread}
            for position, (name, (median, spread)) in enumerate(scaling.items(), 1)
        )
        Lake(spark, output_dir).overwrite(
            "ml", "feature_scaling", create_literal_df(spark, records)
        )
    return features.scale_features(imputed_df, scaling)


def logistic_regression_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a class-balanced logistic regression and score the training and test sets."""
    return _fit_and_predict(
        _prepare_dataset(spark, data_dir, as_of), "Logistic Regression"
    )


def gradient_boosting_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit gradient-boosted trees and score the training and test sets."""
    return _fit_and_predict(
        _prepare_dataset(spark, data_dir, as_of), "Gradient Boosting"
    )


def extra_trees_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit extremely randomised trees and score the training and test sets."""
    return _fit_and_predict(_prepare_dataset(spark, data_dir, as_of), "Extra Trees")


def adaboost_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit AdaBoost and score the training and test sets."""
    dataset = _prepare_dataset(spark, data_dir, as_of)
    classifier = selection.CANDIDATE_LEARNERS["AdaBoost"].fit(dataset.training)
    return with_columns(
        selection.predictions(classifier.score(dataset.rows)),
        rounds_used=literal(len(classifier.trees)),
    )


def model_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return test metrics for the six candidate classifiers, ranked by accuracy."""
    dataset = _prepare_dataset(spark, data_dir, as_of)
    return selection.compare_classifiers(
        dataset, selection.fit_all(dataset.training, selection.CANDIDATE_LEARNERS)
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five-fold cross-validation accuracy of the six candidate classifiers."""
    return selection.cross_validate(_prepare_dataset(spark, data_dir, as_of))


def forest_grid_search(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare eight random forest parameter combinations by five-fold cross-validation accuracy."""
    dataset = _prepare_dataset(spark, data_dir, as_of)
    return selection.GridSearch.run(dataset).report(dataset)


def soft_vote_ensemble(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return weighted soft-voting predictions from the three most accurate classifiers."""
    dataset = _prepare_dataset(spark, data_dir, as_of)
    return selection.predict_with_vote_details(
        dataset, selection.fit_all(dataset.training, selection.CANDIDATE_LEARNERS)
    )


def high_risk_ml_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return the high-risk worklist using rule-based churn probabilities."""
    scored_df = Warehouse.open(spark, data_dir, as_of).scored_customers
    predictions_df = predictions.predict_with_rules(
        build_feature_table(scored_df, *predictions.CONTACT_COLUMNS)
    )
    return predictions.publish_worklist(predictions_df)


def _fit_and_predict(dataset: Dataset, model_name: str) -> DataFrame:
    return selection.predictions(
        selection.CANDIDATE_LEARNERS[model_name]
        .fit(dataset.training)
        .score(dataset.rows)
    )


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, predictions_dir: str | None, as_of: date
) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir, as_of)
    predictions_df = predictions.load_predictions_or_baseline(
        spark, predictions_dir, warehouse
    )
    return labels.with_recorded_label(predictions_df, warehouse)


def _load_labelled_features(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir, as_of)
    features_df = labels.with_recorded_label(warehouse.customer_features, warehouse)
    return features_df.where("churn_label IS NOT NULL")


def _select_engineered_features(
    spark: SparkSession, data_dir: str, as_of: date, *columns: str
) -> DataFrame:
    features_df = features.with_engineered_features(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )
    return features_df.selectExpr("unified_customer_id", *columns)


def _prepare_dataset(spark: SparkSession, data_dir: str, as_of: date) -> Dataset:
    return Dataset.prepare(build_model_inputs(Warehouse.open(spark, data_dir, as_of)))
