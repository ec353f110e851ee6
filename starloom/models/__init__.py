"""Regression, clustering, prediction and forecasting models for the health statistics."""
