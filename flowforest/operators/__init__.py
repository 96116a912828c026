"""DataFrame operators of the flow jobs: cleaning, sampling, features, forests, metrics, reports."""
