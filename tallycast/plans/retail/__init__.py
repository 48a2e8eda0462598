"""Retail demand: sales reports, series, forecasts, anomalies, segments and sales targets."""
