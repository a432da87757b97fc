"""Fitted models: the two forecasters, forecast reconciliation and the demand factor model."""
