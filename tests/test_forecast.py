"""Test the SARIMA model against reference implementations, simulated series and held-out months."""

from functools import partial
from itertools import product
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from basketindex.models import batches, least_squares, likelihood, sarima
from basketindex.operators import forecast
from basketindex.operators.index import personal_index
from basketindex.operators.pooled import pooled_coefficients, fit_pooled_model
from basketindex.operators.short_histories import forecast_short_histories
from basketindex.operators.spending import bucketize, categorize
from basketindex.plans.forecasts import write_forecast
from basketindex.queries import forecasts
from basketindex.queries.dataset import Dataset
from basketindex.queries.incremental import forecast_from_stored_models
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_df,
    make_index_df,
    month,
    to_sorted_tuples,
)

TRUE_COEFFICIENTS = (0.5, 0.3, -0.6)
SEASONAL_PATTERN = [0, 1, 2, 3, 2, 1, 0, -1, -2, -3, -2, -1]


def make_seasonal_trend(length):
    return [100 + t / 2 + SEASONAL_PATTERN[t % 12] for t in range(length)]


def reference_sarima(y, coefficients, future_shocks=()):
    """Evaluate the two SARIMA equations month by month; return y's residuals and future values."""
    phi, theta, seasonal = coefficients
    y, z, e = list(y), [0.0] * 13, [0.0] * 13
    n_obs = len(y)
    for t in range(13, n_obs + len(future_shocks)):
        predicted_diff = (
            phi * z[-1] + theta * e[-1] + seasonal * e[-12] + theta * seasonal * e[-13]
        )
        lag_terms = y[t - 1] + y[t - 12] - y[t - 13]
        if t >= n_obs:
            y.append(lag_terms + predicted_diff + future_shocks[t - n_obs])
        z.append(y[t] - lag_terms)
        e.append(z[-1] - predicted_diff)
    return e[13:n_obs], y[n_obs:]


def sse(y, coefficients):
    return sum(residual**2 for residual in reference_sarima(y, coefficients)[0])


def simulate_series(n_cards, length, seed=0):
    rng = np.random.default_rng(seed)
    start = make_seasonal_trend(13)
    return {
        str(card): start
        + reference_sarima(start, TRUE_COEFFICIENTS, rng.normal(size=length - 13))[1]
        for card in range(n_cards)
    }


def perturb_coefficients(coefficients, bound=0.99):
    for position, delta in product(range(3), (-0.01, 0.01)):
        perturbed = list(coefficients)
        perturbed[position] += delta
        if abs(perturbed[position]) <= bound:
            yield perturbed


def query_filled_series(folder):
    query = "SELECT cc_num, list(personal_cpi ORDER BY month) FROM forward_fill GROUP BY cc_num"
    return dict(query_duckdb(folder, query))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_method_depends_on_forward_filled_length(spark):
    series = {str(length): make_seasonal_trend(length) for length in (1, 5, 6, 16, 17)}
    series["gap"] = [100, None, None, None, None, 101]
    actual = forecast.seasonal_forecast(make_index_df(spark, series)).select(
        "cc_num", "method"
    )
    assert dict(actual.collect()) == {
        "1": "naive",
        "5": "naive",
        "6": "naive_fallback",
        "gap": "naive_fallback",
        "16": "naive_fallback",
        "17": "sarima",
    }


@pytest.mark.parametrize(
    "method", [forecast.seasonal_forecast, forecast.likelihood_forecast]
)
@pytest.mark.parametrize("steps", [1, 30])
def test_extrapolates_linear_trend_with_annual_seasonality(spark, method, steps):
    series = {
        "exact": make_seasonal_trend(48),
        "inexact": [y / 3 for y in make_seasonal_trend(48)],
    }
    rows = (
        method(make_index_df(spark, series), steps).orderBy("cc_num", "month").collect()
    )
    future = make_seasonal_trend(48 + steps)[48:]
    for name in ("forecast", "lower", "upper"):
        assert [row[name] for row in rows] == pytest.approx(
            future + [y / 3 for y in future]
        )


def test_every_card_gets_a_valid_twelve_month_forecast(spark, folder):
    actual = forecasts.personal_forecast(spark, folder)
    expected = query_duckdb(
        folder,
        "SELECT cc_num, month, n_months, last_cpi FROM forecast_naive "
        "JOIN forecast_route USING (cc_num)",
    )
    assert_same_rows(actual.select("cc_num", "month", "n_months", "last_cpi"), expected)
    for row in actual.collect():
        assert row.lower <= row.forecast <= row.upper
        assert row.upper - row.forecast == pytest.approx(
            row.forecast - row.lower, abs=1e-9
        )
        assert (row.method == "sarima") == (row.n_months >= 17)
        assert row.method == "sarima" or row.lower == row.upper == row.last_cpi


def test_timeline_and_envelope_match_forecast(spark, folder):
    forecast_df = forecasts.personal_forecast(spark, folder)
    future = [
        (*row[:2], "forecast", None, *row[2:5]) for row in to_sorted_tuples(forecast_df)
    ]
    query = "SELECT cc_num, month, 'history', personal_cpi, NULL, NULL, NULL FROM personal_index"
    history = query_duckdb(folder, query)
    assert_same_rows(forecasts.history_with_forecast(spark, folder), history + future)

    values_by_card = {}
    for card, _, _, *metrics in history + future:
        values_by_card.setdefault(card, []).extend(
            value for value in metrics if value is not None
        )
    ranges = [
        (card, min(values), max(values)) for card, values in values_by_card.items()
    ]
    assert_same_rows(
        forecasts.forecast_envelope(spark, folder).select("cc_num", "low", "high"),
        [
            (card, low - (high - low) / 10, high + (high - low) / 10)
            for card, low, high in ranges
        ],
    )


@pytest.mark.parametrize(
    "method", [forecast.seasonal_forecast, forecast.likelihood_forecast]
)
def test_forecast_is_isolated_from_other_cards_and_their_failures(spark, method):
    single = {"own": simulate_series(1, 40)["0"]}
    batch = {
        **simulate_series(30, 70, seed=1),
        **single,
        "overflow": [1e200, 1, -1e200, 7, 3] * 8,
    }
    actual = method(make_index_df(spark, batch).coalesce(1))
    assert_same_rows(
        actual.filter("cc_num = 'own'"),
        method(make_index_df(spark, single)),
        tolerance=0,
    )
    failed = actual.filter("cc_num = 'overflow'").select(
        "method", "forecast", "lower", "upper"
    )
    assert_same_rows(failed, [("naive_fallback", 3.0, 3.0, 3.0)] * 12)


def test_fit_error_affects_only_the_failing_series():
    def failing_estimator(panel, given):
        if (panel.points == 7).any():
            raise np.linalg.LinAlgError("singular")
        return sarima.forecast(panel, 1, given)

    cards = pa.array(
        [n and {"series": make_seasonal_trend(n)} for n in (18, None, 20, 30)]
    )
    actual = batches.estimate(
        cards, failing_estimator, pa.struct({"sse": pa.float64()})
    )
    assert actual.to_pylist() == [{"sse": 0}, None, None, {"sse": 0}]


def test_fixed_coefficient_forecast_matches_reference(spark, folder):
    psi = np.cumsum([1] + [0.8 * 0.5**j for j in range(11)])
    expected = []
    for card, y in query_filled_series(folder).items():
        if len(y) >= 17:
            margins = 1.959964 * np.sqrt(
                sse(y, TRUE_COEFFICIENTS) / (len(y) - 13) * np.cumsum(psi**2)
            )
            for step, mean in enumerate(
                reference_sarima(y, TRUE_COEFFICIENTS, [0] * 12)[1]
            ):
                expected.append(
                    (card, step + 1, mean, mean - margins[step], mean + margins[step])
                )
    assert_same_rows(
        forecasts.forecast_from_coefficients(spark, folder).drop("month"), expected
    )


def test_stored_models_reproduce_forecast_and_missing_models_use_default(spark):
    index = make_index_df(spark, simulate_series(3, 50))
    training = index.filter("cc_num != '0'")
    actual = forecast.forecast_with_models(
        index, forecast.fit_models(training), default=TRUE_COEFFICIENTS
    )
    cols = ["cc_num", "month", "forecast", "lower", "upper"]
    stored, fallback = (
        actual.filter(actual.method == name).select(cols) for name in ("own", "default")
    )
    assert_same_rows(stored, forecast.seasonal_forecast(training).select(cols))
    assert_same_rows(
        fallback,
        forecast.forecast_with(index.filter("cc_num = '0'"), TRUE_COEFFICIENTS).select(
            cols
        ),
    )


def test_newly_eligible_cards_use_pooled_model(spark, sample_dir):
    actual = forecast_from_stored_models(spark, sample_dir).checkpoint()
    query = "SELECT cc_num, month, n_months < 17 FROM forecast_naive"
    expected = query_duckdb(sample_dir, f"{query} JOIN forecast_route USING (cc_num)")
    assert_same_rows(
        actual.selectExpr("cc_num", "month", "method = 'naive_fallback'"), expected
    )
    modelled = actual.filter("method != 'naive_fallback'")
    assert 0.9 < modelled.selectExpr("avg(int(method = 'own'))").first()[0] < 1

    data = Dataset(spark, sample_dir)
    fallback = actual.filter("method = 'default'").drop("method")
    initial_spending = bucketize(
        categorize(data.transactions.filter("loaded_at < '2024-07-01'"))
    )
    pooled = pooled_coefficients(personal_index(initial_spending, data.prices))
    pooled_forecast = forecast.forecast_with(data.index, pooled)
    assert_same_rows(
        fallback, pooled_forecast.join(fallback, "cc_num", "left_semi"), tolerance=1e-6
    )


def test_backtest_totals_by_horizon_match_totals_by_card(spark, folder):
    totals = ["sum(scored_months)", "sum(covered)", "sum(model_mae * scored_months)"]
    by_horizon = forecasts.forecast_accuracy_by_horizon(spark, folder)
    by_card = forecasts.forecast_backtest(spark, folder)
    assert sorted(row.horizon for row in by_horizon.collect()) == list(range(1, 13))
    assert_same_rows(by_horizon.selectExpr(totals), by_card.selectExpr(totals))


def test_fitted_coefficients_are_local_minima(spark, folder):
    series = {
        card: y for card, y in query_filled_series(folder).items() if len(y) >= 17
    }
    models = forecasts.sarima_coefficients(spark, folder).collect()
    assert sorted(row.cc_num for row in models) == sorted(series)
    for row in models:
        y, fitted = series[row.cc_num], (row.phi, row.theta, row.seasonal_theta)
        assert max(map(abs, fitted)) <= 0.99 and (
            len(y) >= 26 or row.seasonal_theta == 0
        )
        assert (row.sse, row.sse_zero) == pytest.approx(
            (sse(y, fitted), sse(y, (0, 0, 0)))
        )
        assert row.sse <= row.sse_zero
        assert (
            min(sse(y, coefs) for coefs in perturb_coefficients(fitted))
            >= 0.999 * row.sse - 1e-9
        )


def test_recovers_true_coefficients_with_nominal_interval_coverage(spark):
    index = make_index_df(spark, simulate_series(150, 400))
    means = forecast.fit_models(index).groupBy().avg(*forecast.COEFFICIENTS).first()
    assert tuple(means) == pytest.approx(TRUE_COEFFICIENTS, abs=0.02)
    pooled = fit_pooled_model(index).select(*forecast.COEFFICIENTS).first()
    assert tuple(pooled) == pytest.approx(TRUE_COEFFICIENTS, abs=0.02)
    covered, scored = (
        forecast.backtest(index).groupBy().sum("covered", "scored_months").first()
    )
    assert covered / scored == pytest.approx(0.95, abs=0.03)


@pytest.mark.usefixtures("like_a_cluster")
def test_pooled_coefficients_minimise_total_sse(spark, folder):
    series = [y for y in query_filled_series(folder).values() if len(y) >= 17]

    def total_sse(coefficients):
        return sum(sse(y, coefficients) for y in series)

    (row,) = forecasts.pooled_sarima(spark, folder).collect()
    fitted = (row.phi, row.theta, row.seasonal_theta)
    assert (row.cards, row.points) == (len(series), sum(len(y) - 13 for y in series))
    assert (row.sse, row.sse_zero) == pytest.approx(
        (total_sse(fitted), total_sse((0, 0, 0)))
    )
    assert row.sse <= min(map(total_sse, product((-0.5, 0, 0.5), repeat=3)))
    assert min(map(total_sse, perturb_coefficients(fitted))) >= 0.9999 * row.sse


def test_model_outperforms_naive_forecast_on_holdout_year(spark, sample_dir):
    scores = forecasts.forecast_backtest(spark, sample_dir).collect()
    naive_mae = median(row.flat_mae for row in scores)
    assert len(scores) >= 100
    assert median(row.model_mae for row in scores) < naive_mae
    assert sum(row.covered for row in scores) >= 0.8 * sum(
        row.scored_months for row in scores
    )
    assert median(row.mean_width for row in scores) < 10 * naive_mae


def test_backtest_does_not_leak_holdout_year_into_training(spark):
    y = simulate_series(1, 50)["0"]
    y[36:40], y[45] = [None] * 4, None
    training = make_index_df(spark, {"1": y[:36] + [y[35]] * 2})
    predictions = forecast.seasonal_forecast(training).orderBy("month").collect()
    scored = [
        (actual, row) for actual, row in zip(y[38:], predictions) if actual is not None
    ]
    expected = (
        "1",
        month("2019-01", 37),
        9,
        np.mean([abs(actual - y[35]) for actual, _ in scored]),
        np.mean([abs(actual - row.forecast) for actual, row in scored]),
        sum(bool(row.lower <= actual <= row.upper) for actual, row in scored),
        np.mean([row.upper - row.lower for _, row in scored]),
    )
    assert_same_rows(
        forecast.backtest(make_index_df(spark, {"1": y, "short": y[:47]})), [expected]
    )


def full_kalman_filter(y, coefficients, variance, steps=0):
    """Run a standard 27-state Kalman filter from an approximate diffuse prior.

    Return the log likelihood and a (mean, standard error) pair for each forecast step.
    """
    phi, theta, seasonal = coefficients
    # State-space notation: Z is the observation vector, T the transition matrix, R the noise loading.
    Z = np.zeros(27)
    T = np.zeros((27, 27))
    R = np.zeros(27)
    Z[[0, 11, 12, 13]] = 1, 1, -1, 1
    T[0], T[13, 13] = Z, phi
    T[range(1, 13), range(12)] = T[range(13, 26), range(14, 27)] = 1
    R[[13, 14, 25, 26]] = 1, theta, seasonal, theta * seasonal

    state = np.zeros(27)
    covariance = 1e9 * np.eye(27)
    log_likelihood = 0.0
    predictions = []
    for t in range(len(y) + steps):
        mean = Z @ state
        forecast_variance = Z @ covariance @ Z
        if t < len(y):
            gain = covariance @ Z / forecast_variance
            state = state + gain * (y[t] - mean)
            covariance = covariance - np.outer(gain, gain) * forecast_variance
            if t >= 27:
                scaled_squared_error = (y[t] - mean) ** 2 / forecast_variance
                log_likelihood -= (
                    np.log(2 * np.pi * forecast_variance) + scaled_squared_error
                ) / 2
        else:
            predictions.append((mean, np.sqrt(forecast_variance)))
        state = T @ state
        covariance = T @ covariance @ T.T + variance * np.outer(R, R)
    return log_likelihood, predictions


@pytest.mark.parametrize(
    "coefficients", [TRUE_COEFFICIENTS, (1.05, -1.0, 0.4), (-0.3, 1.7, -1.4)]
)
def test_fast_filter_matches_full_kalman_filter(coefficients):
    series = [simulate_series(1, length, seed=length)["0"] for length in (31, 70, 45)]
    panel = sarima.difference(
        np.concatenate(series), np.array([len(y) for y in series])
    )
    actual = likelihood.forecast(
        panel, steps=18, given=np.outer(coefficients, [1, 1, 1])
    )
    for card, y in enumerate(series):
        variance = actual["variance"][card]
        log_likelihood, predictions = full_kalman_filter(
            y, coefficients, variance, steps=18
        )
        assert actual["log_likelihood"][card] == pytest.approx(log_likelihood, abs=1e-3)
        actual_predictions = np.column_stack(
            [actual["mean"][:, card], actual["error"][:, card]]
        )
        assert actual_predictions == pytest.approx(np.array(predictions), rel=1e-4)


def test_likelihood_fit_is_a_local_maximum(spark):
    series = {**simulate_series(12, 72), "short": simulate_series(1, 30)["0"]}
    fits = (
        forecast.likelihood_forecast(make_index_df(spark, series))
        .filter("horizon = 1")
        .collect()
    )
    assert len(fits) == 13
    for row in fits:
        assert row.method == (
            "naive_fallback" if row.cc_num == "short" else "likelihood"
        )
        if row.method == "likelihood":
            fitted = (row.phi, row.theta, row.seasonal_theta)
            run_filter = partial(
                full_kalman_filter, series[row.cc_num], variance=row.variance
            )
            assert row.log_likelihood == pytest.approx(run_filter(fitted)[0], abs=1e-3)
            best_perturbed = max(
                run_filter(coefs)[0] for coefs in perturb_coefficients(fitted, np.inf)
            )
            assert best_perturbed <= row.log_likelihood + 2e-3


def test_likelihood_prediction_intervals_match_full_kalman_filter(spark, folder):
    series = query_filled_series(folder)
    fits = (
        forecasts.sarima_likelihood_fit(spark, folder).filter("horizon = 12").collect()
    )
    assert sorted(row.cc_num for row in fits) == sorted(series)
    for row in fits:
        assert (row.method == "likelihood") == (row.n_months >= 31)
        if row.method == "likelihood":
            # Scale by the shock standard deviation so the prior is equally diffuse for every card.
            sigma = np.sqrt(row.variance)
            fitted = (row.phi, row.theta, row.seasonal_theta)
            mean, std_error = full_kalman_filter(
                series[row.cc_num] / sigma, fitted, 1.0, 12
            )[1][-1]
            expected = sigma * (mean + 1.959964 * std_error * np.array([0, -1, 1]))
            assert (row.forecast, row.lower, row.upper) == pytest.approx(
                expected, rel=1e-3
            )


def test_converged_fits_on_sample_data_are_local_maxima(spark, sample_dir):
    series = query_filled_series(sample_dir)
    fitted = forecasts.sarima_likelihood_fit(spark, sample_dir).filter(
        "method = 'likelihood'"
    )
    fits = fitted.filter("horizon = 1").collect()
    assert np.mean([row.converged for row in fits]) > 0.98
    for row in (row for row in fits if row.converged):
        scaled_series = series[row.cc_num] / np.sqrt(row.variance)
        coefficients = (row.phi, row.theta, row.seasonal_theta)
        candidates = [coefficients, *perturb_coefficients(coefficients, np.inf)]
        log_likelihoods = [
            full_kalman_filter(scaled_series, coefs, 1.0)[0] for coefs in candidates
        ]
        assert max(log_likelihoods) <= log_likelihoods[0] + 5e-3


def test_shorter_burn_in_fits_shorter_histories(spark):
    index = make_index_df(
        spark, {str(length): simulate_series(1, length)["0"] for length in (17, 18, 30)}
    )
    actual = forecast.likelihood_forecast(index, burn_in=14).select("cc_num", "method")
    assert dict(actual.collect()) == {
        "17": "naive_fallback",
        "18": "likelihood",
        "30": "likelihood",
    }


def test_reports_non_convergence_at_iteration_limit(spark, monkeypatch):
    index = make_index_df(spark, simulate_series(3, 60))
    y = simulate_series(1, 60)["0"]
    with pytest.raises(RuntimeError, match="not converged"):
        fit_pooled_model(index, max_passes=1)
    monkeypatch.setattr(least_squares, "MAX_ITERATIONS", 1)
    assert {row.method for row in forecast.seasonal_forecast(index).collect()} == {
        "naive_fallback"
    }
    monkeypatch.setattr(sarima, "fit", lambda panel: np.zeros((3, 1)))
    assert not likelihood.forecast(sarima.difference(np.array(y), np.array([60])), 1)[
        "converged"
    ]


def test_write_forecast_uses_requested_estimator(spark, tmp_path):
    index = make_index_df(spark, simulate_series(3, 60))
    cols = ["cc_num", "month", "forecast", "lower", "upper"]
    stored = write_forecast(index, str(tmp_path), estimator="likelihood")
    assert_same_rows(
        stored.select(cols), forecast.likelihood_forecast(index).select(cols)
    )


def test_short_histories_are_backfilled_and_use_pooled_model(spark, folder):
    backfilled = query_duckdb(
        folder,
        """SELECT cc_num, n_months, last_month, list((month, personal_cpi) ORDER BY month)
        FROM (
            SELECT cc_num, month, personal_cpi FROM personal_index
            UNION ALL
            SELECT cc_num, month, round(sum(basket_share * cpi_index) + 1e-9, 2)
            FROM basket_shares JOIN cpi_norm USING (category) JOIN forecast_route USING (cc_num)
            JOIN (SELECT cc_num, count(*) AS lines FROM basket_shares GROUP BY ALL) USING (cc_num)
            WHERE month < first_month GROUP BY cc_num, month, lines HAVING count(*) = lines
        ) JOIN forecast_route USING (cc_num) WHERE n_months BETWEEN 6 AND 27 GROUP BY ALL""",
    )
    phi, theta, _ = pooled = pooled_coefficients(Dataset(spark, folder).index)
    psi = np.cumsum([1] + [(phi + theta) * phi**j for j in range(11)])
    expected = []
    for card, n_months, last_month, points in backfilled:
        cpi_by_month = {12 * day.year + day.month: value for day, value in points}
        y = []
        for month_index in range(min(cpi_by_month), max(cpi_by_month) + 1):
            y.append(
                cpi_by_month[month_index] if month_index in cpi_by_month else y[-1]
            )
        model = ("naive_fallback", None, None, None)
        means = [y[-1]] * 12
        margins = [0] * 12
        if len(y) >= 17:
            model = ("pooled", *pooled)
            means = reference_sarima(y, pooled, [0] * 12)[1]
            margins = 1.959964 * np.sqrt(
                sse(y, pooled) / (len(y) - 13) * np.cumsum(psi**2)
            )
        for step, (mean, margin) in enumerate(zip(means, margins), 1):
            prediction = mean, mean - margin, mean + margin
            expected.append(
                (
                    card,
                    month(str(last_month), step),
                    n_months,
                    len(y),
                    *model,
                    *prediction,
                )
            )
    assert expected
    assert_same_rows(
        forecasts.short_history_forecast(spark, folder), expected, tolerance=1e-6
    )


def test_short_histories_use_naive_fallback_without_pooled_model(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    actual = forecast_short_histories(
        data.spending.filter("year(month) = 2023"), data.prices
    )
    summary = actual.selectExpr(
        "method", "phi", "lower = upper", "model_months > 17"
    ).distinct()
    assert_same_rows(summary, [("naive_fallback", None, True, True)])


def test_basket_forecast_is_weighted_sum_of_shared_price_forecasts(spark, folder):
    future = forecast.price_forecast(Dataset(spark, folder).prices).collect()
    expected = {}
    for card, _, bucket, share in query_duckdb(folder, "SELECT * FROM basket_shares"):
        for price in (row for row in future if row.category == bucket):
            contribution = np.array([share, share * price.cpi_index])
            expected[card, price.month] = (
                expected.get((card, price.month), 0) + contribution
            )
    rows = [(*key, *sums) for key, sums in expected.items()]
    assert_same_rows(forecasts.basket_forecast(spark, folder), rows)


def test_price_forecast_is_close_to_seasonal_naive_with_drift(spark, sample_dir):
    prices = Dataset(spark, sample_dir).prices
    history = sorted(
        (row.month, row.category, row.cpi_index) for row in prices.collect()
    )

    def get_cpi(bucket, as_of, years_back=0):
        cutoff = as_of.replace(year=as_of.year - years_back)
        return [
            value for day, name, value in history if name == bucket and day <= cutoff
        ][-1]

    last_month = history[-1][0]
    future = forecast.price_forecast(prices).collect()
    assert len(future) == 5 * 12
    for row in future:
        drift = get_cpi(row.category, last_month) - get_cpi(row.category, last_month, 1)
        assert row.cpi_index == pytest.approx(
            get_cpi(row.category, row.month, 1) + drift, rel=0.1
        )


def test_price_forecast_covers_full_horizon_when_series_ends_early(spark):
    rows = [
        (bucket, month("2019-01", t), value)
        for bucket, length in (
            ("Other", 48),
            ("Groceries", 30),
            ("Health & Fitness", 3),
        )
        for t, value in enumerate(make_seasonal_trend(length))
    ]
    prices = make_df(spark, "category string, month date, cpi_index double", rows)
    y = make_seasonal_trend(60)
    expected = [
        (bucket, month("2019-01", t), y[2] if bucket == "Health & Fitness" else y[t])
        for bucket in ("Other", "Groceries", "Health & Fitness")
        for t in range(48, 60)
    ]
    assert_same_rows(forecast.price_forecast(prices).select(*prices.columns), expected)
