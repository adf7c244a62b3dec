"""Per-stock technical indicators, market-level statistics, and valuation screens."""
