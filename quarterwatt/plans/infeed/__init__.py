"""Measured power, best-of-infeed and the best estimate of production."""
