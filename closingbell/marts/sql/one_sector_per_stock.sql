SELECT stock_code, min(sector_name) AS sector FROM raw_sectors WHERE stock_code IS NOT NULL GROUP BY stock_code
