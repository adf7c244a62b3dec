"""The star schema: a stock dimension, a daily price fact and a daily summary per market."""
