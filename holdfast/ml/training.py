"""End-to-end training of the churn model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import pandas as pd

from holdfast.ml import evaluation, selection
from holdfast.ml.dataset import Dataset
from holdfast.ml.forests import Forest
from holdfast.ml.learner import Learner
from holdfast.ml.linear import LinearModel
from holdfast.ml.model import ChurnModel, ModelStore, importance_ranking

log = logging.getLogger(__name__)

TARGET_ACCURACY = 0.85
ENSEMBLE = "Voting Ensemble"
TUNED_FOREST = "Tuned Random Forest"


def train(
    dataset: Dataset,
    store: ModelStore,
    learners: Mapping[str, Learner] = selection.CANDIDATE_LEARNERS,
    grid: Sequence[Forest] = selection.FOREST_GRID,
    target_accuracy: float = TARGET_ACCURACY,
) -> ChurnModel:
    """Fit and compare the learners, then save the selected model with feature importances, test metrics and curves.

    If none reaches ``target_accuracy``, a tuned forest replaces the best individual model. The voting
    ensemble of the top three is selected if it is at least as accurate as each of the ``learners``.
    """
    classifiers = selection.fit_all(dataset.training, learners)
    test_scores_df = selection.score_with_classifiers(dataset.test, classifiers)
    leaderboard = selection.rank_models(test_scores_df)
    single_model_name = leaderboard[0]["model"]
    best_accuracy = leaderboard[0]["accuracy"]

    extra_classifiers = {
        ENSEMBLE: selection.build_voting_ensemble(
            classifiers, [row["model"] for row in leaderboard]
        )
    }
    if best_accuracy < target_accuracy:
        single_model_name = TUNED_FOREST
        extra_classifiers[single_model_name] = selection.GridSearch.run(
            dataset, grid
        ).classifier
    classifiers |= extra_classifiers
    extra_scores_df = selection.score_with_classifiers(dataset.test, extra_classifiers)
    report = pd.DataFrame(leaderboard + selection.rank_models(extra_scores_df))
    log.info("Test metrics of the candidates:\n%s", report.to_string(index=False))

    accuracies = dict(zip(report["model"], report["accuracy"]))
    selected_name = (
        ENSEMBLE if accuracies[ENSEMBLE] >= best_accuracy else single_model_name
    )
    model = ChurnModel(selected_name, dataset.preparation, classifiers[selected_name])
    # Linear models have no impurity-based importances, so use those of the ensemble's tree models.
    importance_classifier = classifiers[
        ENSEMBLE if isinstance(model.classifier, LinearModel) else selected_name
    ]
    version_dir = store.save(
        model,
        {
            "candidates": report,
            "feature_importance": importance_ranking(importance_classifier),
        },
    )
    test_scores_df = test_scores_df.unionByName(
        extra_scores_df.where(extra_scores_df["model"] == selected_name)
    )
    evaluation.curves(test_scores_df, ["model"]).write.parquet(f"{version_dir}/curves")
    return model
