-- uses: price_versions
SELECT * EXCLUDE (version, revised) FROM price_versions WHERE version = 1 OR revised
