"""Training data filters for quality, toxicity and benchmark contamination."""
