SELECT * FROM latest_observations WHERE series_id IN (SELECT series_id FROM series_buckets)
