"""Price, volume, spread and execution quality metrics computed from tick data."""
