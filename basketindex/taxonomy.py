"""The category hierarchy: raw merchant code, fine category, price bucket, price series."""

# Maps merchant codes from the card feeds to fine categories.
CODE_TO_FINE_CATEGORY = {
    "entertainment": "Entertainment",
    "food_dining": "Restaurants & Dining",
    "gas_transport": "Gas & Transport",
    "grocery_net": "Groceries",
    "grocery_pos": "Groceries",
    "health_fitness": "Health & Fitness",
    "home": "Home",
    "kids_pets": "Kids & Pets",
    "misc_net": "Miscellaneous",
    "misc_pos": "Miscellaneous",
    "personal_care": "Personal Care",
    "shopping_net": "Shopping",
    "shopping_pos": "Shopping",
    "travel": "Travel",
}

# Maps each fine category to the bucket whose series is used to price it.
FINE_CATEGORY_TO_BUCKET = {
    "Entertainment": "Other",
    "Gas & Transport": "Gas & Transport",
    "Groceries": "Groceries",
    "Health & Fitness": "Health & Fitness",
    "Home": "Other",
    "Kids & Pets": "Other",
    "Miscellaneous": "Other",
    "Personal Care": "Other",
    "Restaurants & Dining": "Restaurants & Dining",
    "Shopping": "Other",
    "Travel": "Gas & Transport",
}

# Maps the five price buckets to their column or struct field names.
BUCKET_TO_COLUMN = {
    "Groceries": "groceries",
    "Restaurants & Dining": "restaurants_dining",
    "Gas & Transport": "gas_transport",
    "Health & Fitness": "health_fitness",
    "Other": "other",
}

# Maps official national CPI series to price buckets.
SERIES_TO_BUCKET = {
    "CUUR0000SA0": "Other",
    "CUUR0000SAF11": "Groceries",
    "CUUR0000SAM": "Health & Fitness",
    "CUUR0000SEFV": "Restaurants & Dining",
    "CUUR0000SETB01": "Gas & Transport",
}

# A series ID consists of this prefix, an area code and an item code.
SERIES_PREFIX = "CUUR"
NATIONAL_AREA = "0000"

# Unmapped spending falls back to the all-items series, which is also the headline CPI.
DEFAULT_BUCKET = "Other"
HEADLINE_BUCKET = "Other"

# Placeholder the loader writes for an empty card number or merchant code.
MISSING_TEXT = "nan"

BUCKETS = tuple(BUCKET_TO_COLUMN)
BUCKET_COLUMNS = tuple(BUCKET_TO_COLUMN.values())
FINE_CATEGORIES = tuple(FINE_CATEGORY_TO_BUCKET)
NATIONAL_SERIES = tuple(SERIES_TO_BUCKET)
