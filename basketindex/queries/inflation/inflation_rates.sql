SELECT i.cc_num, i.month, i.personal_cpi,
    100 * (i.personal_cpi / nullif(m.personal_cpi, 0) - 1) AS mom_pct,
    100 * (i.personal_cpi / nullif(y.personal_cpi, 0) - 1) AS yoy_pct,
    100 * (h.cpi_index / e.cpi_index - 1) AS headline_yoy_pct
FROM personal_index i
LEFT JOIN personal_index m ON m.cc_num = i.cc_num AND m.month = i.month - INTERVAL 1 MONTH
LEFT JOIN personal_index y ON y.cc_num = i.cc_num AND y.month = i.month - INTERVAL 12 MONTH
LEFT JOIN headline_index h ON h.month = i.month
LEFT JOIN headline_index e ON e.month = i.month - INTERVAL 12 MONTH
