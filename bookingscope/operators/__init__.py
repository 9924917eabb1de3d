"""Reusable DataFrame operators: aggregates, ranking, sampling, quantiles, sessions, graphs."""
