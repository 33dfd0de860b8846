"""Validate archived price API responses and flatten them to monthly observations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    inline,
    lag,
    lead,
    lit,
    make_date,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from basketindex.functions.evaluation import with_pushdown_barrier
from basketindex.functions.lookups import map_lookup
from basketindex.functions.months import is_before
from basketindex.functions.text import parse_decimal
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import SERIES_TO_BUCKET, DEFAULT_BUCKET, NATIONAL_SERIES

FIRST_YEAR, LAST_YEAR = 2018, 2030

_ENTRY_TYPE = "struct<year: string, period: string, value: string>"
_SERIES_SCHEMA = f"struct<seriesID: string, data: array<{_ENTRY_TYPE}>>"

# Spark's JSON readers ignore trailing content after the first value. To detect it, each body is
# wrapped in an array and followed by a sentinel (``seal``), which is the second element only if the
# body is exactly one JSON value. The sentinel is the body's own hash, so the body cannot contain it.
_RESPONSE_SCHEMA_TEMPLATE = "struct<Results: struct<series: array<{}>>, seal: string>"
_RESPONSE_ARRAY_SCHEMA = f"array<{_RESPONSE_SCHEMA_TEMPLATE.format(_SERIES_SCHEMA)}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRICT_JSON_OPTIONS_SQL = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's validation status (``verdict``) and, if ``ok``, its ``series`` array.

    The failure statuses are ``http_error``, ``bad_json`` and ``no_results``.
    """
    body = when(col("http_status") < 400, col("body_text"))
    wrapped_body = concat(
        lit('{"parts": ['), body, lit(', {"seal": "'), "seal", lit('"}]}')
    )
    parsed = from_json(
        wrapped_body,
        f"parts {_RESPONSE_ARRAY_SCHEMA}, misfit string",
        _STRICT_JSON_OPTIONS,
    )

    # from_json does not distinguish syntax errors from type mismatches, and drops a whole array
    # for one bad element. The few corrupt records fall back to the slower variant parser, which
    # is exact but rejects duplicate keys. Bodies with duplicate keys are parsed element by element.
    elementwise_parse_sql = f"""
        transform(from_json(parsed.misfit, 'parts array<string>', {_STRICT_JSON_OPTIONS_SQL}).parts, text ->
            transform(array(from_json(text, '{_RESPONSE_SCHEMA_TEMPLATE.format("string")}')), part -> struct(
                struct(transform(part.Results.series, one -> struct(
                    from_json(one, 'seriesID string').seriesID AS seriesID,
                    transform(from_json(one, 'data array<string>').data,
                              entry -> from_json(entry, '{_ENTRY_TYPE}')) AS data
                )) AS series) AS Results,
                part.seal AS seal))[0])"""
    parts_sql = f"""
        if(parsed.misfit IS NULL, parsed.parts, coalesce(
            try_variant_get(try_parse_json(parsed.misfit), '$.parts', '{_RESPONSE_ARRAY_SCHEMA}'),
            if(json_object_keys(parsed.misfit) IS NULL, NULL, {elementwise_parse_sql})
        ))"""
    is_single_value_sql = "array_size(parts) = 2 AND get(parts, 1).seal = seal"
    status_sql = f"""
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN ({is_single_value_sql}) IS NOT TRUE THEN 'bad_json'
             WHEN get(parts, 0).Results.series IS NULL THEN 'no_results'
             ELSE 'ok' END"""
    series_sql = f"if({status_sql} = 'ok', get(parts, 0).Results.series, NULL)"
    return (
        responses.withColumn("seal", md5(body))
        .withColumn("parsed", parsed)
        .withColumn("parts", expr(parts_sql))
        .select(
            *responses.columns,
            with_pushdown_barrier(verdict=expr(status_sql), series=expr(series_sql)),
        )
    )


def _parse_entry_month(year: Column, period: Column) -> Column:
    """Parse an entry's month, returning null for annual or semiannual averages and invalid years."""
    is_monthly = period.rlike(r"\AM(?:0[1-9]|1[0-2])\z") & year.rlike(r"\A[0-9]{4}\z")
    month_number = substring(period, 2, 2).cast("int")
    return when(is_monthly, make_date(year.cast("int"), month_number, lit(1)))


def _extract_monthly_entries(responses: DataFrame) -> DataFrame:
    """Flatten valid responses to monthly entries, with a null ``obs_value`` if non-numeric."""
    parsed_entry = with_pushdown_barrier(
        obs_month=_parse_entry_month(col("year"), col("period")),
        obs_value=parse_decimal(col("value")),
    )
    metadata_cols = ("response_id", "fetched_at", "series_id", "category")
    return (
        validate_responses(responses)
        .select(
            "response_id", "fetched_at", inline("series").alias("series_id", "data")
        )
        .withColumn(
            "category", map_lookup("series_id", SERIES_TO_BUCKET, DEFAULT_BUCKET)
        )
        .select(*metadata_cols, inline("data"))
        .select(*metadata_cols, parsed_entry)
        .filter("series_id IS NOT NULL AND obs_month IS NOT NULL")
    )


def observations(responses: DataFrame) -> DataFrame:
    """Return all numeric monthly observations from valid responses, including duplicates."""
    return _extract_monthly_entries(responses).filter("obs_value IS NOT NULL")


def add_response_counts(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and counts of series, observations and skipped entries."""

    def is_observation(entry: Column) -> Column:
        month = _parse_entry_month(entry["year"], entry["period"])
        return month.isNotNull() & parse_decimal(entry["value"]).isNotNull()

    def count_entries(entries: Column) -> Column:
        return coalesce(array_size(entries), lit(0)).cast("bigint")

    all_entries = expr("flatten(array_compact(series.data))")
    entries_with_series_id = expr(
        "flatten(array_compact(filter(series, one -> one.seriesID IS NOT NULL).data))"
    )
    return (
        validate_responses(responses)
        .withColumn("series_count", count_entries(col("series")))
        .withColumn(
            "observations",
            count_entries(F.filter(entries_with_series_id, is_observation)),
        )
        .withColumn("skipped", count_entries(all_entries) - col("observations"))
        .drop("series")
    )


def in_year_range(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Return a predicate for observations within the inclusive year range."""
    return F.year("obs_month").between(first_year, last_year)


def get_latest_values(price_observations: DataFrame) -> DataFrame:
    """Keep the latest fetch per series and month, breaking ties by highest response ID, then value."""
    latest_value = F.max(struct("fetched_at", "response_id", "obs_value"))["obs_value"]
    return price_observations.groupBy("obs_month", "series_id", "category").agg(
        latest_value.alias("obs_value")
    )


def filter_fetched_before(responses: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Return responses fetched before the start of ``cutoff_date``, or all of them if it is None."""
    return (
        responses.filter(is_before("fetched_at", cutoff_date))
        if cutoff_date
        else responses
    )


def select_observations(
    responses: DataFrame,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the :func:`observations` for the given series and year range."""
    is_selected = col("series_id").isin(list(series_ids)) & in_year_range(
        first_year, last_year
    )
    return observations(responses).filter(is_selected)


def build_price_series(
    responses: DataFrame,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the monthly price table for the given series and years, in the ``cpi_series`` schema."""
    return get_latest_values(
        select_observations(responses, series_ids, first_year, last_year)
    )


def find_response_errors(
    responses: DataFrame,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the invalid responses and values that :func:`build_price_series` silently skips."""
    is_selected = col("series_id").isin(list(series_ids)) & in_year_range(
        first_year, last_year
    )
    invalid_responses = validate_responses(responses).filter("verdict != 'ok'")
    invalid_values = _extract_monthly_entries(responses).filter(
        is_selected & col("obs_value").isNull()
    )
    return invalid_responses.selectExpr("response_id", "verdict AS fault").unionByName(
        invalid_values.selectExpr(
            "response_id",
            "concat('bad value for ', series_id, ' in ', obs_month) AS fault",
        )
    )


def get_latest_per_series(price_observations: DataFrame) -> DataFrame:
    """Return the most recently fetched observation for the latest month of each series."""
    latest_observation = F.max(
        struct("obs_month", "fetched_at", "response_id", "obs_value")
    )
    return (
        price_observations.groupBy("series_id")
        .agg(latest_observation.alias("newest"))
        .select("series_id", "newest.*")
        .select("series_id", "obs_month", "obs_value", "fetched_at", "response_id")
    )


def build_revision_history(price_observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per run of fetches with the same value.

    The archive grows with every fetch while the number of price keys stays fixed, so a window
    partitioned by price alone would grow without bound. Runs are instead detected within each
    fetch week, then merged across week boundaries using one summary row per price and week.
    """
    price_keys = ["series_id", "obs_month"]
    price_week_keys = [*price_keys, "week"]
    week_window = Window.partitionBy(*price_week_keys).orderBy("valid_from")
    runs = materialize(
        price_observations.groupBy(*price_keys, col("fetched_at").alias("valid_from"))
        .agg(expr("max(struct(response_id, obs_value)).obs_value AS obs_value"))
        .withColumn("week", expr("trunc(date(valid_from), 'week')"))
        .withColumn("previous", lag("obs_value").over(week_window))
        .filter("NOT obs_value <=> previous")
        .withColumns(
            {
                "run": row_number().over(week_window),
                "valid_to": lead("valid_from").over(week_window),
            }
        )
    )

    # ``carried`` flags weeks whose first run continues the previous week's last run.
    price_window = Window.partitionBy(*price_keys).orderBy("week")
    preceding_window = price_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("week"))
    weekly_summary = (
        runs.groupBy(*price_week_keys)
        .agg(
            expr("count(*) AS runs"),
            expr("min_by(obs_value, run) AS opening"),
            expr("max_by(obs_value, run) AS closing"),
            expr("min(valid_from) AS first_start"),
            expr("min(valid_to) AS second_start"),
        )
        .withColumn(
            "carried", col("opening").eqNullSafe(lag("closing").over(price_window))
        )
        .select(
            *price_week_keys,
            "carried",
            F.sum(expr("runs - int(carried)"))
            .over(preceding_window)
            .alias("earlier_runs"),
            F.min(expr("if(carried, second_start, first_start)"))
            .over(following_window)
            .alias("next_start"),
        )
    )
    return (
        runs.join(weekly_summary, price_week_keys)
        .filter("run > 1 OR NOT carried")
        .selectExpr(
            *price_keys,
            "coalesce(earlier_runs, 0) + run - int(carried) AS revision",
            "obs_value",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )
