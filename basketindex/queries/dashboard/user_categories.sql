SELECT cc_num,
    list_sort(list(DISTINCT category)) AS categories,
    count(DISTINCT category) AS bucket_count
FROM monthly_weights
GROUP BY cc_num
