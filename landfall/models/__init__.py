"""Statistical models. Predictive models are evaluated on out-of-time data and log their error against a baseline."""
