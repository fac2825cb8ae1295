"""Machine learning jobs: forecasting, prediction, segmentation and recommendation.

Each job trains only on rows before a cutoff or outside a holdout set, and returns its predictions
alongside the actual outcomes, so the model can be evaluated directly from its output.
"""
