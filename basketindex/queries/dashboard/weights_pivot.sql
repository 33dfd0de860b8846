SELECT cc_num, month,
    avg(weight) FILTER (category = 'Groceries') AS groceries,
    avg(weight) FILTER (category = 'Restaurants & Dining') AS restaurants_dining,
    avg(weight) FILTER (category = 'Gas & Transport') AS gas_transport,
    avg(weight) FILTER (category = 'Health & Fitness') AS health_fitness,
    avg(weight) FILTER (category = 'Other') AS other
FROM monthly_weights
GROUP BY ALL
