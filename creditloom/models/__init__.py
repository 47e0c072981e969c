"""Credit default models: training, bundle publishing, scoring and explainability."""
