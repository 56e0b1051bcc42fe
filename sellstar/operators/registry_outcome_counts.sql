-- uses: enrich_companies
SELECT outcome, count(*) AS n FROM enrich_companies GROUP BY outcome
