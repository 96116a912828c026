"""flowforest: PySpark jobs for training and evaluating a network-flow attack classifier.

The package turns stored flow documents into a cleaned, deduplicated and class-weighted
training table, trains random forests with Spark ML, selects the most important features,
scores flows, and evaluates stored predictions. Every step is a DataFrame transformation
that Spark plans and distributes; see README.md for the layout.
"""

__version__ = "0.1.0"
