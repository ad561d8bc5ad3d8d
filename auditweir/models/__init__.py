"""Models trained on the event store: risk scores, peer groups, baselines and forecasts."""
