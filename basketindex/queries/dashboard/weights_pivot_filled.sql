SELECT cc_num, month,
    coalesce(groceries, 0) AS groceries,
    coalesce(restaurants_dining, 0) AS restaurants_dining,
    coalesce(gas_transport, 0) AS gas_transport,
    coalesce(health_fitness, 0) AS health_fitness,
    coalesce(other, 0) AS other
FROM weights_pivot
