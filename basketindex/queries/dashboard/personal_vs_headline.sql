WITH official AS (
    SELECT cc_num, month, cpi_index
    FROM forecast_route JOIN headline_index ON month BETWEEN first_month AND last_month
)
SELECT cc_num, month, personal_cpi, cpi_index
FROM personal_index FULL JOIN official USING (cc_num, month)
