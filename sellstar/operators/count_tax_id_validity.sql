-- uses: split_valid_tax_ids
SELECT is_valid, count(*) AS n FROM split_valid_tax_ids GROUP BY is_valid
