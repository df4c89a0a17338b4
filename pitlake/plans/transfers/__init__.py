"""Transfer anomaly scoring: event preparation, behaviour features, runs and scoring."""
