"""Fitted models: curves, change points, calibration, classification and estimation."""
