-- uses: first_delivered
SELECT * FROM first_delivered
