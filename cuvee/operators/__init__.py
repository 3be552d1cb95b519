"""The data work: samples, models, scoring, metrics, reports, profiles and runs."""
