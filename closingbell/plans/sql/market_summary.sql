-- uses: sector_rollup
SELECT * EXCLUDE (level, sector) FROM sector_rollup WHERE level = 'market'
