"""Model plans: the sentiment classifier, its training job and its metrics."""
