"""PySpark pipelines for preparing raw customer tables and training and evaluating boosted-tree classifiers."""
