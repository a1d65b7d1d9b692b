"""Feature engineering, training, scoring and monitoring for the service models."""
