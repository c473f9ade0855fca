"""Default-risk classifiers: training, saving, loading and scoring."""
