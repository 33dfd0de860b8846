SELECT cc_num, month, category, fine_category, w0, cpi_index, w0 * cpi_index AS contribution
FROM active_months JOIN base_weights USING (cc_num) JOIN cpi_norm USING (category, month)
