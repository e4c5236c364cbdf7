"""Fitted models: seasonal curves, forecasts, gap filling, clustering and homogenisation."""
