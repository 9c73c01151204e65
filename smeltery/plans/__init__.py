"""The jobs that build and maintain the bronze, silver and gold tables."""
