-- The official all-items index.
SELECT month, cpi_index FROM cpi_norm WHERE category = 'Other'
