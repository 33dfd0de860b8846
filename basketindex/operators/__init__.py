"""DataFrame transformations that process all cards at once.

Arguments with the same name share a schema across operators:

- ``transactions``: trans_date, cc_num, category (raw code), amt.
- ``purchases``: trans_date, cc_num, category (fine), spend.
- ``spending``: cc_num, month, category (bucket), fine_category, spend; per purchase or aggregated.
- ``weights``: ``spending`` summed per fine_category, with total_month and weight.
- ``months``: one row per card and month, with per-bucket structs ``spend`` and ``share``.
- ``prices``: category (bucket), month, cpi_index.
- ``index``: cc_num, month, personal_cpi.
- ``forecast``: cc_num, month, forecast, lower, upper.

Only transactions and purchases can be skewed by card. They are aggregated per card and month on
the map side before any shuffle. After that, a card has at most a few rows per calendar month, so
windows and joins keyed by card have balanced partitions.
"""
