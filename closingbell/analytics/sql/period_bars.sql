-- uses: newest_bars
WITH rolled AS (
    SELECT
        stock_code, period, date_trunc(period, trade_date)::DATE AS period_start,
        first(open ORDER BY trade_date) AS open,
        max(high) AS high,
        min(low) AS low,
        last(close ORDER BY trade_date) AS close,
        TRY_CAST(sum(volume) AS BIGINT) AS volume,
        count(*)::INTEGER AS bars
    FROM (
        SELECT *, unnest(['week', 'month']) AS period
        FROM newest_bars
        WHERE list_count([open, high, low, close, volume]) = 5
    )
    GROUP BY stock_code, period, period_start
), moves AS (
    SELECT
        *, lag(close::HUGEINT) OVER (PARTITION BY stock_code, period ORDER BY period_start) AS base,
        close - base AS move
    FROM rolled
)
SELECT
    * EXCLUDE (base, move),
    TRY_CAST(if(base > 0, sign(move) * ((abs(move) * 20000 + base) // (2 * base)), NULL) * 0.0001 AS DECIMAL(10, 4))
        AS change_rate
FROM moves
