"""Trip models for tariffs, durations, payment, demand, location types and anomalies."""
