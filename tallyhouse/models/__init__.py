"""Estimation and forecasting models for demand, stock and customer behavior."""
