"""Models fitted to the readings: distributions, power curves, forecasts and risks."""

# Use as MLlib's ``maxIter`` so that only the convergence tolerance stops a fit.
UNBOUNDED_MAX_ITER = 2**31 - 1
