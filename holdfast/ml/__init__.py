"""The churn model: labels, features, exploration, training, evaluation and scoring."""
