"""Models for predicting transit times, SLA breaches and demand."""
