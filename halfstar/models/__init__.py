"""Rating prediction models: training, tuning, diagnostics and recommendations."""
