"""Training, evaluation and explanation of coverage improvement models."""
