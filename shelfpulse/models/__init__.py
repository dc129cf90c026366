"""Forecasting, regression, clustering and text models."""
