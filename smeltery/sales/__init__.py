"""Reports on customers, revenue and the order lifecycle, built on the silver and gold tables."""
