"""Training and inference for review and restaurant models, using Spark MLlib."""
