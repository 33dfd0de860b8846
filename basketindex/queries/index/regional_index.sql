WITH rebased AS (
    SELECT series_id, obs_month,
        100 * obs_value / arg_min(obs_value, obs_month) OVER (PARTITION BY series_id) AS local_index
    FROM latest_observations
    WHERE obs_value > 0
), per_card AS (
    SELECT area_code, cc_num, month,
        sum(basket_share * coalesce(local_index, cpi_index)) AS card_cpi,
        coalesce(sum(basket_share) FILTER (local_index IS NOT NULL), 0) AS local_share
    FROM needed_prices
    JOIN current_holders USING (cc_num)
    JOIN series_buckets s USING (category)
    LEFT JOIN rebased r
        ON r.series_id = replace(s.series_id, '0000', area_code) AND obs_month = month
    WHERE area_code IS NOT NULL
    GROUP BY ALL
)
SELECT area_code, month,
    count(*) AS cards, avg(card_cpi) AS mean_cpi, avg(local_share) AS local_share
FROM per_card
WHERE card_cpi IS NOT NULL
GROUP BY ALL
