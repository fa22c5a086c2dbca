"""Models for proxy selection, missing-value imputation and municipality similarity."""
