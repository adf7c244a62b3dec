-- uses: fact_daily_price
SELECT
    *,
    list_filter(
        [
            if(list_count([open, high, low, close, volume]) < 5, 'missing_value', NULL),
            if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price_not_positive', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high < low, 'high_below_low', NULL),
            if(open < low OR open > high OR close < low OR close > high, 'outside_range', NULL),
            if(change_rate NOT BETWEEN -0.3 AND 0.3, 'jump', NULL)
        ],
        lambda reason: reason IS NOT NULL
    ) AS reasons
FROM fact_daily_price
WHERE len(reasons) > 0
