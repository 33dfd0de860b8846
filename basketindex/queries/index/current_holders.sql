-- Each card's newest holder record.
SELECT cc_num, household_id, area_code
FROM card_holders
QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY updated_at DESC, record_id DESC) = 1
