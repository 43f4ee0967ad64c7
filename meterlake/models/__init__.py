"""Forecasting, anomaly detection and model fitting. Functions that take ``keys`` fit all series in a single job."""
