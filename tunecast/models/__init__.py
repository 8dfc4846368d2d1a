"""Model fitting and evaluation; only model-sized results reach the driver."""
