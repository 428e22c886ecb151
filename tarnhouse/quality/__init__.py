"""Data quality checks: rule definitions, evaluation and reporting."""
