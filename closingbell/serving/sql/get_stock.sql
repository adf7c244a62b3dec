-- uses: served_stocks
FROM served_stocks WHERE stock_code = '004213'
