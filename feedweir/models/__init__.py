"""Statistical models of the patient records."""
