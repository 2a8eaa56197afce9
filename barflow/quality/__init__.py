"""Data quality metrics, the quality gate and the release of approved data."""
