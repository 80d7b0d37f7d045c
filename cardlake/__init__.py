"""Card-payment lakehouse jobs on Spark: rule scoring, bronze/silver/gold layers,
card-day reports, data-quality checks and high-risk alert streams."""

__version__ = "0.1.0"
