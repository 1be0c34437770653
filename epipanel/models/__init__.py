"""Regressors with a common interface: fit on a ``TrainingSet``, ``predict`` on any rows, save and load."""
