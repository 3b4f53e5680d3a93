"""DataFrame operators: corpus cleaning, profiling, features, models, evaluation."""
