"""Boosted-tree classifiers on MLlib: training, early stopping, tuning and packaging."""
