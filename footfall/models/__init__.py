"""Models trained on the shop's data: page and source value, propensity, forecasts and segments."""
