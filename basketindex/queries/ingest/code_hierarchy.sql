-- The known merchant codes, with their fine categories and price buckets.
SELECT * FROM (VALUES
    ('entertainment', 'Entertainment', 'Other'),
    ('food_dining', 'Restaurants & Dining', 'Restaurants & Dining'),
    ('gas_transport', 'Gas & Transport', 'Gas & Transport'),
    ('grocery_net', 'Groceries', 'Groceries'),
    ('grocery_pos', 'Groceries', 'Groceries'),
    ('health_fitness', 'Health & Fitness', 'Health & Fitness'),
    ('home', 'Home', 'Other'),
    ('kids_pets', 'Kids & Pets', 'Other'),
    ('misc_net', 'Miscellaneous', 'Other'),
    ('misc_pos', 'Miscellaneous', 'Other'),
    ('personal_care', 'Personal Care', 'Other'),
    ('shopping_net', 'Shopping', 'Other'),
    ('shopping_pos', 'Shopping', 'Other'),
    ('travel', 'Travel', 'Gas & Transport')
) AS codes(code, fine_category, bucket)
