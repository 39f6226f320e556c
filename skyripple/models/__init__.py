"""Models fitted to the network's data: calibrations, trends, biases, forecasts and clusters."""
