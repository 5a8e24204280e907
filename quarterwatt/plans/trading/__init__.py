"""Own trades, market prices and positions."""
