"""shelfwise: Spark-native rating preparation, factor-model training and experiment analytics.

Every operator is a function from DataFrames to a DataFrame.  Raw shelf
interactions become k-core filtered, densely indexed and exactly split rating
sets; those train biased matrix-factorization models, either centrally or by
federated averaging of the item side; and the run store (runs, metric log,
progress events, client replies, parameters) is analysed with ordinary
DataFrame plans that Catalyst can prune, push down and parallelise.
"""

__version__ = "0.1.0"
