-- Merging each load ends where rebuilding after it does.
-- uses: medallion_refresh
FROM medallion_refresh
