"""Feature engineering over array<double> vectors and categorical columns."""
