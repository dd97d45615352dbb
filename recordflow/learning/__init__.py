"""Machine learning models trained on ingested user records."""
