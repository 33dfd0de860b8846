WITH pooled AS (
    SELECT * FROM purchase_facts JOIN current_holders USING (cc_num) WHERE household_id IS NOT NULL
), opening AS (
    SELECT * FROM pooled QUALIFY month = min(month) OVER (PARTITION BY household_id)
), basket AS (
    SELECT household_id, category,
        sum(spend) / sum(sum(spend)) OVER (PARTITION BY household_id) AS share
    FROM opening
    GROUP BY household_id, category
), months AS (
    SELECT household_id, month, count(DISTINCT cc_num) AS active_cards FROM pooled GROUP BY ALL
)
SELECT household_id, month, active_cards, round(sum(share * cpi_index) + 1e-9, 2) AS household_cpi
FROM months JOIN basket USING (household_id) JOIN cpi_norm USING (category, month)
GROUP BY ALL
