"""Data quality reports for delivered and published data."""
