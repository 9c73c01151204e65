-- The pairs of addresses that are one inserted, deleted or replaced code point apart.
-- uses: silver_customers
WITH addresses AS (
    SELECT lower(trim(email, ' ')) AS address, count(*) AS holders
    FROM silver_customers WHERE contains(email, '@') GROUP BY 1
), places AS (
    SELECT *, unnest(range(length(address) + 1)) AS kept FROM addresses
), masks AS (
    SELECT address, holders, left(address, kept) AS head,
           unnest([substr(address, kept + 1), substr(address, kept + 2)]) AS tail
    FROM places
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b, a.holders AS customers_a,
       b.holders AS customers_b
FROM masks a JOIN masks b USING (head, tail)
WHERE a.address < b.address
