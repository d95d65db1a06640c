"""Sales records: loading, features, scenarios, synthetic data and demand models."""
