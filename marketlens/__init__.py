"""marketlens: a Spark-native warehouse and analytics library for marketplace exports.

Raw order, item, payment, review, customer, product, seller and category
exports are loaded as text, typed in a staging layer, modelled as a star
schema, and summarised into serving marts, reports, metrics and data-quality
checks. Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the whole chain and the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
