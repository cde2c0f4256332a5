"""Spark ML stages for feature preparation, forecasting and percentage error evaluation.

They compose with built-in stages in a `Pipeline`, expose their params to `ParamGridBuilder`,
`CrossValidator` and `TrainValidationSplit`, and are saved and loaded as part of the pipeline.
"""

__all__ = []
