"""Feature engineering, regression models and model monitoring with MLlib."""
