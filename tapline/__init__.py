"""tapline: offer-card click features on Spark.

Turns raw impression ("prints"), click ("taps") and payment ("pays") logs into a
labelled, per-impression feature table, and validates, profiles and compares such
tables. Every operator is a function from DataFrames to a DataFrame, so the whole
job stays one declarative Spark plan until a sink writes it.
"""

__version__ = "0.1.0"
