"""Multi-step plans: preparation, training windows, the ensemble, scoring and evaluation."""
