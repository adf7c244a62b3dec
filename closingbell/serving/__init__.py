"""Serving layer over the marts: single lookups, batch requests and exports to downstream systems."""
