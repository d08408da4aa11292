"""Feature engineering on bars: cleaning, indicators, rolling statistics, lags, scaling and labels."""
