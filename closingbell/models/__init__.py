"""Models fitted to prices and valuations: factors, peers, sectors, styles, forecasts and feed anomaly detection."""
