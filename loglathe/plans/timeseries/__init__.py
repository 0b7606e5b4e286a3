"""Time series analysis of log counts: distributions, bursts, spikes, trends and correlations."""
