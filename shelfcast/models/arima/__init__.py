"""One automatic ARIMA model per series.

``training`` preprocesses each series with window functions and aggregates it into a model row; only
the order search in ``orders`` runs in Python. ``forecasting`` depends only on those rows, and
``regressors`` adds known covariates.
"""
