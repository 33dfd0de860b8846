-- The national price series, with the bucket each one prices.
SELECT * FROM (VALUES
    ('CUUR0000SA0', 'Other'),
    ('CUUR0000SAF11', 'Groceries'),
    ('CUUR0000SAM', 'Health & Fitness'),
    ('CUUR0000SEFV', 'Restaurants & Dining'),
    ('CUUR0000SETB01', 'Gas & Transport')
) AS buckets(series_id, category)
