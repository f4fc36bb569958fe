"""Budget-constrained retention incentive allocation on Spark.

From raw orders, buyer accounts and order lines the library builds customer
histories, picks one decision date (anchor) per repeat customer, estimates a
baseline repurchase probability per freight band, prices four incentive
options by expected value and allocates a fixed budget to the best ones.
Every stage is a DataFrame transformation; nothing is collected to the
driver except bounded metadata (split points of a distributed sort).
"""

from retainwise.config import DecisionParams, Offer, DEFAULT_PARAMS

__all__ = ["DecisionParams", "Offer", "DEFAULT_PARAMS"]
