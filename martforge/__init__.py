"""martforge: a retail data warehouse built on Spark DataFrames.

Landed extracts of an online store are loaded into bronze tables
incrementally, modelled into silver dimensions and facts, summarised into
gold marts, and queried by analytical reports, a maintained day-channel
rollup and reconciliation checks.
"""

__version__ = "0.1.0"
