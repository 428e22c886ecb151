"""Small ML models on lakehouse tables: regression, forecasting, clustering and recommendations."""
