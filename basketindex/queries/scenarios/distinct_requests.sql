-- Each what-if request once, and whether it asks for an allowed shock.
SELECT DISTINCT *,
    coalesce(
        category IN (SELECT category FROM series_buckets)
            AND shock_pct BETWEEN -50 AND 50 AND shock_pct <> 0,
        false) AS active
FROM shock_requests
