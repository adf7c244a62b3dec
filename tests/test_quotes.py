import datetime as dt
from math import inf, nan

from closingbell.ingest.quotes import (
    classify_downloads,
    empty_frames,
    flatten_frames,
    frames_to_quotes,
    quote_bars,
)
from closingbell.sources.tables import OHLCV_COLUMNS, QUOTE_FRAMES, QUOTES
from tests.support import at, make_table_df, rows

VALUES = {
    "open": 73_000.9,
    "high": 74_000.0,
    "low": -0.9,
    "close": 73_500.0,
    "volume": 1e6,
}


def make_quote(download_id, row_no=1, **overrides):
    metadata = {
        "download_id": download_id,
        "row_no": row_no,
        "ticker": "005930.KS",
        "fetched_at": at(1),
    }
    return {**metadata, "ts": "2026-03-23T00:00:00+09:00", **VALUES, **overrides}


def series(field, ticker, *values):
    return {"field": field, "ticker": ticker, "vals": list(values)}


def test_converts_quotes_to_integer_bars(spark):
    bar = (
        1,
        "005930.KS",
        1,
        "005930",
        dt.date(2026, 3, 23),
        73_000,
        74_000,
        0,
        73_500,
        10**6,
        "quote_feed",
        at(1),
    )
    assert rows(
        quote_bars(make_table_df(spark, QUOTES, [make_quote(1), make_quote(1)]))
    ) == [bar, bar]


def test_invalid_download_does_not_affect_other_downloads(spark):
    quotes = [
        *(
            make_quote(1),
            make_quote(1, 2, close=nan, high=inf),
            make_quote(1, 3, volume=None, ts="NaT"),
            make_quote(1, 4, adj_close=inf),
        ),
        *(make_quote(2), make_quote(2, 2, high=inf), make_quote(2, 3, ts=None)),
        *(
            make_quote(3),
            make_quote(3, 2, ts="2026-02-30"),
            make_quote(3, 3, ticker="000001.KQ"),
        ),
        make_quote(4, ts=None, **dict.fromkeys(VALUES)),
    ]
    quotes = make_table_df(spark, QUOTES, quotes)
    assert rows(classify_downloads(quotes)) == [
        (1, "005930.KS", "loaded", 4, 2, 2),
        (2, "005930.KS", "bad_value", 3, 0, 0),
        (3, "000001.KQ", "loaded", 1, 0, 1),
        (3, "005930.KS", "bad_time", 2, 0, 0),
        (4, "005930.KS", "empty", 1, 1, 0),
    ]
    assert rows(quote_bars(quotes), "download_id", "row_no") == [(1, 1), (1, 4), (3, 3)]


def test_flat_and_wide_downloads_produce_same_bars(spark):
    fields = [
        series(name.capitalize(), "005930.KS", value) for name, value in VALUES.items()
    ]
    wide_df = make_table_df(
        spark,
        QUOTE_FRAMES,
        [{"bar_times": [make_quote(1)["ts"]], "series": fields, "fetched_at": at(1)}],
    )
    assert rows(quote_bars(frames_to_quotes(wide_df))) == rows(
        quote_bars(make_table_df(spark, QUOTES, [make_quote(1)]))
    )


def test_flatten_handles_malformed_series_and_empty_frames(spark):
    malformed_series = [
        series("Close", "B", 1.0),
        series("Open", None, 7.0, 7.0),
        series("Close", "A", nan, inf, 9.0),
        None,
        series("Close", "B", 8.0, 8.0),
        {"field": "High", "ticker": "A", "vals": None},
        series("High", "A", 8.0, 8.0),
        series("close", "", 8.0, 8.0),
    ]
    empty_records = [
        {},
        {"bar_times": [], "series": malformed_series},
        {"bar_times": ["t"], "series": []},
        {"bar_times": ["t"], "series": [None]},
    ]
    frames = make_table_df(
        spark,
        QUOTE_FRAMES,
        [{"bar_times": ["t", None], "series": malformed_series}, *empty_records],
    )
    flattened_df = flatten_frames(frames)
    assert rows(flattened_df, "ticker", "row_no", "ts", "close") == [
        ("", 1, "t", None),
        ("", 2, None, None),
        ("A", 1, "t", None),
        ("A", 2, None, inf),
        ("B", 1, "t", 1.0),
        ("B", 2, None, None),
    ]
    assert set(
        rows(flattened_df, *(name for name in OHLCV_COLUMNS if name != "close"))
    ) == {(None,) * 4}
    assert rows(empty_frames(frames), "frame_id") == [(2,), (3,), (4,), (5,)]
