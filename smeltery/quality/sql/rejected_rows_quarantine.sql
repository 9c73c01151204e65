-- Each delivered row that does not reach silver, with the reason.
-- uses: delivered_rows
SELECT entity, record_id, if(place > 1, 'superseded', rule_name) AS reason, _source_file,
       _ingested_at
FROM delivered_rows
WHERE place > 1 OR NOT valid
