"""Prediction and recommendation models built with Spark ML or from aggregates. All expect the
current version of each input row."""
