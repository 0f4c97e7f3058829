"""Training, loading and scoring of next-day demand models."""
