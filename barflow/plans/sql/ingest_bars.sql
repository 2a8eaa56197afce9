-- uses: first_delivered
SELECT * EXCLUDE (batch_id) FROM first_delivered SEMI JOIN instruments USING (symbol)
WHERE make_timestamp(time * 1000000) BETWEEN '2021-12-15 12:00:00' AND '2025-12-15 12:00:00'
