SELECT * FROM bucket_weights
