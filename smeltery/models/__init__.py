"""Models trained with Spark on the cleaned tables and the billing records.

Each job writes its artifacts to a folder: the fitted model under `models`, and a row of holdout
metrics in the `quality` table.
"""
