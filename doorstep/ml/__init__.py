"""Features, models and evaluation for predicting late deliveries."""
