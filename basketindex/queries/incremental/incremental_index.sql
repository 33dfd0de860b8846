WITH early AS (
    SELECT * FROM purchase_facts WHERE loaded_at < TIMESTAMP '2024-07-01'
), opening AS (
    SELECT * FROM early QUALIFY month = min(month) OVER (PARTITION BY cc_num)
), basket AS (
    SELECT cc_num, category, sum(spend) / sum(sum(spend)) OVER (PARTITION BY cc_num) AS share
    FROM opening
    GROUP BY cc_num, category
), earlier AS (
    SELECT cc_num, month, round(sum(share * cpi_index) + 1e-9, 2) AS old_cpi
    FROM (SELECT DISTINCT cc_num, month FROM early)
    JOIN basket USING (cc_num)
    JOIN cpi_norm USING (category, month)
    GROUP BY ALL
)
SELECT cc_num, month,
    CASE WHEN old_cpi IS NULL THEN 'inserted'
        WHEN personal_cpi IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    old_cpi, personal_cpi AS new_cpi
FROM earlier FULL JOIN personal_index USING (cc_num, month)
WHERE old_cpi IS DISTINCT FROM personal_cpi
