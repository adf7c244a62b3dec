-- uses: dim_stock
(
    SELECT stock_code, stock_code || if(market_type = 'KOSPI', '.KS', '.KQ') AS ticker
    FROM dim_stock
    ORDER BY market_cap DESC NULLS LAST, stock_code
    LIMIT 100
)
UNION ALL
SELECT stock_code, ticker FROM default_stocks WHERE NOT EXISTS (FROM dim_stock)
