"""Forecaster evaluation, hyperparameter search and analysis of past search results."""
