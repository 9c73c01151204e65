"""Data quality reports on deliveries, their defects, and records excluded from the summary."""
