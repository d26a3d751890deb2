"""Models trained on the fact data: regression, forecasting, clustering and recommendations."""
