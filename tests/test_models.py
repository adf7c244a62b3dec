"""Validate the models against brute-force results or held-out data."""

import datetime as dt
import tracemalloc
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, least, lit, when

from closingbell.definitions import load_statement
from closingbell.ingest.quotes import quote_bars
from closingbell.marts.views import MartViews
from closingbell.models import (
    anomalies,
    factors,
    forecasts,
    peers,
    queries,
    sectors,
    valuation,
)
from closingbell.models.vectors import ReturnVectors, top_k_indices
from closingbell.sources.tables import (
    BAR_KEY,
    OHLCV_COLUMNS,
    DIM_STOCK,
    FACT_DAILY_PRICE,
    PRICE_COLUMNS,
    QUOTES,
    RAW_PRICES,
    RAW_SECTORS,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_table_df,
    price,
    rows,
)

CUTOFF = dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def matrix(large) -> pd.DataFrame:
    """Build the stock-by-date return matrix for stocks with at least 60 returns."""
    sql = f"FROM ({load_statement('plausible_returns')}) QUALIFY count(*) OVER (PARTITION BY stock_code) >= 60"
    return (
        connect_duckdb(large)
        .sql(sql)
        .df()
        .pivot(index="stock_code", columns="trade_date", values="change_rate")
        .fillna(0)
    )


def make_fact_from_returns(spark, returns_bps: np.ndarray):
    """Build a price fact table where row n of `returns_bps` holds stock n's returns in basis points."""
    records = [
        {
            "stock_code": f"{stock:04d}",
            "trade_date": day(day_idx + 1),
            "change_rate": Decimal(int(value)).scaleb(-4),
        }
        for (stock, day_idx), value in np.ndenumerate(returns_bps)
    ]
    return make_table_df(spark, FACT_DAILY_PRICE, records)


def assert_peers_match_brute_force(
    peers_pdf: pd.DataFrame, matrix: pd.DataFrame, shortfall: float = 0.06
) -> float:
    """Check peers against a brute-force cosine similarity search and return their recall."""
    nonzero_returns = matrix[matrix.any(axis=1)]
    unit_vectors = nonzero_returns.to_numpy() / np.linalg.norm(
        nonzero_returns, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    k = min(5, len(nonzero_returns) - 1)
    np.fill_diagonal(similarities, -np.inf)
    stock_idx, peer_idx = (
        nonzero_returns.index.get_indexer(peers_pdf[name])
        for name in ("stock_code", "peer_code")
    )
    assert peers_pdf.groupby(
        "stock_code"
    ).peer_code.nunique().to_dict() == dict.fromkeys(nonzero_returns.index, k)
    assert len(peers_pdf) == k * len(nonzero_returns)
    np.testing.assert_allclose(
        peers_pdf.similarity, similarities[stock_idx, peer_idx], atol=1e-12
    )
    optimal_total = np.sort(similarities)[:, -k:].sum()
    assert optimal_total - peers_pdf.similarity.sum() <= shortfall * abs(optimal_total)
    return np.mean(peers_pdf.similarity >= np.sort(similarities)[stock_idx, -k] - 1e-12)


def test_peer_search_has_high_recall(spark, large, matrix):
    assert (
        assert_peers_match_brute_force(
            queries.similar_stocks(spark, large).toPandas(), matrix
        )
        > 0.95
    )


def test_peer_search_is_near_optimal_when_all_clusters_exceed_block_size(
    spark, large, matrix, monkeypatch
):
    monkeypatch.setattr(peers, "_CENTRES", 4)
    monkeypatch.setattr(peers, "_BLOCK_SIZE", 100)
    assert_peers_match_brute_force(
        queries.similar_stocks(spark, large).toPandas(), matrix
    )


def test_peer_search_falls_back_to_exact_when_error_bound_is_not_met(
    spark, monkeypatch
):
    monkeypatch.setattr(peers, "_BLOCK_SIZE", 40)
    returns_bps = np.random.default_rng(0).integers(-300, 300, (80, 60))
    peers_pdf = peers.find_similar_stocks(
        make_fact_from_returns(spark, returns_bps), max_shortfall=0
    ).toPandas()
    assert_peers_match_brute_force(
        peers_pdf,
        pd.DataFrame(returns_bps, index=[f"{stock:04d}" for stock in range(80)]),
        shortfall=1e-12,
    )


@pytest.mark.parametrize("stocks", [3, 7, 600])
def test_peer_search_handles_random_returns_with_many_duplicates(
    spark, monkeypatch, stocks
):
    monkeypatch.setattr(peers, "_BLOCK_SIZE", 100)
    returns_bps = np.random.default_rng(stocks).integers(-300, 300, (stocks, 60))
    returns_bps[: stocks // 3] = returns_bps[0]
    returns_bps[-1] = 0
    peers_pdf = peers.find_similar_stocks(
        make_fact_from_returns(spark, returns_bps), cluster_size=12
    ).toPandas()
    assert_peers_match_brute_force(
        peers_pdf,
        pd.DataFrame(returns_bps, index=[f"{stock:04d}" for stock in range(stocks)]),
    )


@pytest.mark.parametrize("stocks", [1000, 9000])
def test_scoring_block_size_is_bounded_regardless_of_partition_size(spark, stocks):
    histories_df = spark.range(stocks, numPartitions=1).select(
        array(lit(day(1))).alias("dates"), array(lit(0.1)).alias("returns")
    )
    vectors = ReturnVectors(histories_df, [day(1)], stocks)
    blocks_by_size = vectors.total(
        (stocks + 1,), lambda block: np.bincount([len(block)], minlength=stocks + 1)
    )
    assert blocks_by_size @ np.arange(stocks + 1) == stocks
    assert np.flatnonzero(blocks_by_size).max() <= 256


def test_top_k_indices_has_low_memory_overhead():
    scores = np.random.default_rng(0).random((3000, 500))
    tracemalloc.start()
    top_indices = top_k_indices(scores, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_array_equal(
        np.sort(top_indices), np.sort(np.argsort(scores)[:, -5:])
    )
    assert peak_bytes < scores.nbytes / 4


def test_factors_match_exact_svd(spark, large, matrix):
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    factors_pdf = (
        queries.return_factors(spark, large).toPandas().sort_values("trade_date")
    )
    assert sorted(set(factors_pdf.factor)) == [1, 2, 3]
    for number, factor in factors_pdf.groupby("factor"):
        component = components[number - 1]
        np.testing.assert_allclose(
            factor.score, component * np.sign(max(component, key=abs)), atol=1e-8
        )
        np.testing.assert_allclose(
            factor.explained_share,
            singular_values[number - 1] ** 2 / (singular_values**2).sum(),
        )


def test_factor_count_does_not_exceed_matrix_rank(spark):
    rank_one_returns = np.outer([1, -2, 3, 0], np.arange(60) - 20)
    assert set(
        rows(
            factors.compute_return_factors(
                make_fact_from_returns(spark, rank_one_returns)
            ),
            "factor",
        )
    ) == {(1,)}
    assert factors.compute_return_factors(
        make_fact_from_returns(spark, rank_one_returns * 0)
    ).isEmpty()


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_inferred_sectors_beat_majority_class_baseline(spark, request, tables):
    predictions_pdf = queries.infer_sectors(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="known_sector")
    assert predictions_pdf.predicted_sector.isin(labelled_pdf.known_sector).all()
    baseline_accuracy = labelled_pdf.known_sector.value_counts(normalize=True).max()
    assert (
        labelled_pdf.known_sector == labelled_pdf.predicted_sector
    ).mean() > baseline_accuracy + 0.3


@pytest.mark.parametrize("sectors_per_pass", [1, 1024])
def test_sector_inference_does_not_leak_own_label(spark, sectors_per_pass):
    rng = np.random.default_rng(1)
    returns_bps = np.repeat(rng.integers(-300, 300, (3, 60)), 3, axis=0) + rng.integers(
        -30, 30, (9, 60)
    )

    def predict_sectors(**labels):
        records = [
            {"stock_code": f"{stock:04d}", "sector_name": name}
            for name, stocks in labels.items()
            for stock in stocks
        ]
        predictions_df = sectors.infer_sectors(
            make_fact_from_returns(spark, returns_bps),
            make_table_df(spark, RAW_SECTORS, records),
            sectors_per_pass,
        )
        return [
            sector
            for _, sector in rows(predictions_df, "stock_code", "predicted_sector")
        ]

    assert predict_sectors(a=[0, 1], b=[3, 4, 2], c=[6, 7], alone=[8])[:6] == [
        "a",
        "a",
        "a",
        "b",
        "b",
        "b",
    ]
    assert predict_sectors(c=[6, 7], alone=[8])[8] == "c"
    assert predict_sectors(alone=[8]) == ["alone"] * 8 + [None]


def test_valuation_clusters_converge_and_explain_at_least_half_the_variance(
    spark, large
):
    styles_pdf = queries.valuation_clusters(spark, large).toPandas()
    points = pd.DataFrame(
        {
            "roe": styles_pdf.roe.astype(float),
            "pbr": np.log(styles_pdf.pbr.astype(float)),
        }
    )
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(styles_pdf.cluster).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert sorted(set(styles_pdf.cluster)) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == styles_pdf.cluster).mean() >= 0.99
    assert (
        distances[styles_pdf.index, styles_pdf.cluster].sum()
        <= (points**2).sum().sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_identical_points_share_a_cluster_and_no_cluster_is_empty(spark, distinct):
    values = [0] * 500 + list(range(distinct))
    stocks = [
        {"stock_code": str(n), "roe": Decimal(value**3), "pbr": Decimal(1)}
        for n, value in enumerate(values)
    ]
    assignments = set(
        rows(
            valuation.cluster_valuation_styles(make_table_df(spark, DIM_STOCK, stocks)),
            "roe",
            "cluster",
        )
    )
    assert len(assignments) == distinct and len(
        {cluster for _, cluster in assignments}
    ) == min(distinct, 4)


def test_clustering_logs_when_unexplained_variance_exceeds_threshold(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(valuation, "_RESTARTS", 2)
    grid = [
        {"stock_code": str(n), "roe": Decimal(n % 4), "pbr": Decimal(2 ** (n // 4))}
        for n in range(16)
    ]
    styles_df = valuation.cluster_valuation_styles(
        make_table_df(spark, DIM_STOCK, grid), max_unexplained=0.1
    )
    assert (
        len(set(rows(styles_df, "cluster"))) == 4
        and "of the variance unexplained" in caplog.text
    )


def test_kmeans_reseeds_empty_clusters(spark):
    points_df = spark.range(3).select(
        array(col("id") * 1.0, lit(0.0)).alias("point"), lit(1).alias("count")
    )
    cost, centroids = valuation._run_kmeans(
        points_df, [[0.0, 0.0], [99.0, 0.0], [100.0, 0.0]], 3
    )
    assert (cost, len(centroids)) == (0, 3)


@pytest.mark.parametrize("examples", [4, 49, 50])
def test_forecasts_learn_from_small_training_sets(spark, examples):
    alternating_df = make_fact_from_returns(spark, np.array([[100, -100] * 30]))
    fact_df = alternating_df.withColumn(
        "volume", when(col("change_rate") > 0, 900).otherwise(100)
    )
    directions = forecasts.next_day_direction(fact_df, day(examples + 3)).collect()
    assert all((row.probability > 0.5) == row.went_up for row in directions)
    result = forecasts.volume_forecast(fact_df, day(examples + 2)).toPandas()
    assert (
        np.linalg.norm(result.predicted - result.actual)
        < np.linalg.norm(result.baseline - result.actual) / 2
    )


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_volume_forecast_beats_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.volume_forecast(spark, data_dir).toPandas()
    sql = f"""
        SELECT stock_code, trade_date, ln(volume),
            lag(ln(volume)) OVER (PARTITION BY stock_code ORDER BY trade_date) AS last
        FROM ({load_statement("newest_bars")}) WHERE volume > 0 QUALIFY last IS NOT NULL AND trade_date >= '{CUTOFF}'
    """
    assert_same_rows(
        result.drop(columns="predicted").itertuples(index=False),
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )
    assert np.linalg.norm(result.predicted - result.actual) <= 0.95 * np.linalg.norm(
        result.baseline - result.actual
    )


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_direction_forecast_auc_beats_random_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.next_day_direction(spark, data_dir).toPandas()
    sql = f"""
        SELECT stock_code, trade_date, change_rate > 0 FROM ({load_statement("plausible_returns")})
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY trade_date) > 2 AND trade_date >= '{CUTOFF}'
    """
    assert_same_rows(
        result.drop(columns="probability").itertuples(index=False),
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )
    num_positives = result.went_up.sum()
    auc = (
        result.probability.rank()[result.went_up].mean() - (num_positives + 1) / 2
    ) / (len(result) - num_positives)
    assert result.probability.between(0, 1).all() and auc >= 0.54


@pytest.mark.parametrize(
    "forecast", [forecasts.volume_forecast, forecasts.next_day_direction]
)
def test_forecasts_have_no_lookahead_bias(spark, small, forecast):
    fact_df = MartViews(spark, small).fact()
    target_date = dt.date(2025, 2, 12)
    is_future = col("trade_date") >= target_date
    multipliers = {
        "volume": when(is_future, 9).otherwise(1),
        "change_rate": when(is_future, -1).otherwise(1),
    }
    perturbed_df = fact_df.withColumns(
        {name: col(name) * multiplier for name, multiplier in multipliers.items()}
    )
    expected_df, actual_df = (
        forecast(df, CUTOFF).where(col("trade_date") == target_date)
        for df in (fact_df, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        rows(expected_df, "stock_code", expected_df.columns[-1]),
        rows(actual_df, "stock_code", expected_df.columns[-1]),
    )


@pytest.mark.parametrize(
    "cutoff", [day(1), day(70)], ids=["nothing to learn from", "nothing varies"]
)
def test_forecasts_are_finite_with_empty_or_constant_training_data(spark, cutoff):
    fact_df = make_fact_from_returns(spark, np.zeros((1, 80))).withColumn(
        "volume", lit(5)
    )
    for forecast in (forecasts.volume_forecast, forecasts.next_day_direction):
        predictions = [row[-1] for row in forecast(fact_df, cutoff).collect()]
        assert predictions and np.isfinite(predictions).all()


def test_injected_feed_errors_score_above_normal_bars(spark):
    rng = np.random.default_rng(2)

    def make_bar(code, day_number, base_price, volume_scale=1.0):
        close = int(base_price * rng.lognormal(0, 0.01))
        high_low = {"high": int(close * 1.01), "low": int(close * 0.99)}
        return price(
            code,
            day_number,
            close,
            **high_low,
            volume=int(volume_scale * rng.lognormal(12, 0.3)),
        )

    # Synthetic errors: prices and volumes reported in the wrong unit.
    errors = {
        "wrong price": make_bar("A", 63, 100_000),
        "wrong volume": make_bar("A", 65, 10_000, volume_scale=1e-3),
    }
    normal_bars = [make_bar("A", n, 10_000) for n in (61, 62, 64, 66)] + [
        make_bar("A", 67, 10_000, volume_scale=0),
        make_bar("new", 61, 7),
    ]
    history = [make_bar("A", n, 10_000) for n in range(1, 60)] + [price("A", 60, 1)]
    landed_df = make_table_df(
        spark,
        RAW_PRICES,
        [*normal_bars, *(row | {"source": name} for name, row in errors.items())],
    )
    scored_df = anomalies.score_bars(
        landed_df, make_table_df(spark, RAW_PRICES, history)
    )
    assert rows(scored_df.where("suspect"), "source", "reason") == [
        ("wrong price", "price"),
        ("wrong volume", "volume"),
    ]
    assert (
        scored_df.where(
            "error_score BETWEEN 0 AND 1 AND (error_score > 0.5) = suspect"
        ).count()
        == landed_df.count()
    )


def test_price_level_shift_is_accepted_only_if_it_resembles_a_stock_split(spark):
    scenarios = {
        "wrong unit": [100] * 5,
        "another stock": [1, 1, 1.17, 1.17, 1.17],
        "shifted day": [1, 0.8, 1, 1, 1],
        "split": [1, 1, 0.1, 0.1, 0.1],
        "split on the first day": [0.5] * 5,
        "no history": [1, 1, 1, 3.3, 1],
    }
    history = [
        price(code, n, 1000 + n % 2)
        for code in scenarios
        if code != "no history"
        for n in range(1, 62)
    ]
    landed = [
        price(code, n, round(1000 * ratio), 70)
        for code, ratios in scenarios.items()
        for n, ratio in enumerate(ratios, 64)
    ]
    reingested = [price("split", 30, 1000, 71), price("split", 31, 1200, 71)]
    scored_df = anomalies.score_bars(
        make_table_df(spark, RAW_PRICES, landed + reingested),
        make_table_df(spark, RAW_PRICES, history),
    )
    error_days = {
        "wrong unit": range(64, 69),
        "another stock": (66, 67, 68),
        "shifted day": (65,),
        "no history": (67,),
    }
    expected = [
        ("split", day(31)),
        *((code, day(n)) for code, days in error_days.items() for n in days),
    ]
    assert rows(scored_df.where("suspect"), *BAR_KEY) == sorted(expected)


def test_injected_quote_errors_are_detected_with_high_recall_and_precision(
    spark, large
):
    views = MartViews(spark, large)
    bars = quote_bars(views.read(QUOTES)).where(least(*PRICE_COLUMNS) > 0).toPandas()
    # Synthetic errors: entire downloads in the wrong unit, and downloads that switch to an adjacent stock's bars.
    bucket = bars.download_id % 37
    bars["planted"] = np.select(
        [bucket == 0, (bucket == 1) & (bars.row_no > 2)], ["unit", "other"], ""
    )
    deduplicated_bars = bars.groupby(["trade_date", "stock_code"])[
        list(OHLCV_COLUMNS)
    ].first()
    adjacent_stock_bars = deduplicated_bars.groupby("trade_date").transform(
        lambda values: np.roll(values, 1)
    )
    is_swapped = bars.planted == "other"
    swapped_keys = pd.MultiIndex.from_frame(
        bars.loc[is_swapped, ["trade_date", "stock_code"]]
    )
    bars.loc[is_swapped, list(OHLCV_COLUMNS)] = adjacent_stock_bars.loc[
        swapped_keys
    ].to_numpy()
    bars.loc[bars.planted == "unit", list(PRICE_COLUMNS)] *= 100

    scored_pdf = anomalies.score_bars(
        spark.createDataFrame(pa.Table.from_pandas(bars)), views.bars()
    ).toPandas()
    recall = scored_pdf.groupby("planted").suspect.mean()
    assert recall["unit"] > 0.95 and recall["other"] > 0.9
    assert (scored_pdf.planted[scored_pdf.suspect] != "").mean() > 0.85


def test_non_positive_prices_are_flagged_with_few_false_positives(spark, large):
    scored_pdf = queries.bad_bar_detector(spark, large).toPandas()
    has_invalid_price = (scored_pdf[list(PRICE_COLUMNS)] <= 0).any(axis=1)
    assert scored_pdf.suspect.notna().all() and has_invalid_price.any()
    assert (
        scored_pdf.suspect[has_invalid_price].all()
        and scored_pdf.suspect[~has_invalid_price].mean() < 0.005
    )
