-- Every delivered customer row, segment normalised, with its place among its key's rows.
SELECT * REPLACE (array_to_string(
           list_transform(string_split(lower(trim(segment, ' ')), ' '),
                          lambda word: upper(word[1]) || word[2:]), ' ') AS segment),
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY _ingested_at DESC, _source_file DESC, name DESC NULLS LAST,
                    email DESC NULLS LAST, raw_customers.segment DESC NULLS LAST
       ) AS place
FROM raw_customers
