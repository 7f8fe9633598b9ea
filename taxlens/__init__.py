"""taxlens: credit assessment of enterprises from VAT invoice and tax filing data, on Spark.

Every operator is a function from DataFrames to a DataFrame and computes all
enterprises at once; a single enterprise is a filter applied afterwards.
"""

__version__ = "0.1.0"
