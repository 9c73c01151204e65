"""Tables that are incrementally maintained by streaming jobs.

No job sets a watermark, because late data must never be dropped. Results therefore depend on
neither arrival order nor batch boundaries, and state grows with the number of keys. All state lives
in streaming aggregations, which pre-aggregate hot keys before the shuffle. Stateful batches run
without adaptive query execution, so jobs write each batch first and then join on the stored rows.
"""
