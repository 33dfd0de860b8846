WITH opening AS (
    SELECT cc_num, coalesce(new_bucket, category) AS category, spend
    FROM purchase_facts LEFT JOIN bucket_overrides USING (raw_code)
    QUALIFY month = min(month) OVER (PARTITION BY cc_num)
), basket AS (
    SELECT cc_num, category, sum(spend) / sum(sum(spend)) OVER (PARTITION BY cc_num) AS share
    FROM opening
    GROUP BY cc_num, category
), remapped AS (
    SELECT cc_num, month, round(sum(share * cpi_index) + 1e-9, 2) AS new_cpi
    FROM active_months JOIN basket USING (cc_num) JOIN cpi_norm USING (category, month)
    GROUP BY ALL
)
SELECT cc_num, month, personal_cpi AS old_cpi, new_cpi
FROM personal_index FULL JOIN remapped USING (cc_num, month)
