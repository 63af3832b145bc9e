"""solarledger: billing analytics for solar prosumers on Apache Spark.

Hourly grid-meter reports are validated and turned into typed readings,
totalled per month, compared across three net-metering plans and settled
hour by hour at market spot prices.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so a batch of
any number of reports is planned and optimised by Catalyst as one query.
"""

ZONE = "Europe/Vilnius"
ENERGY_TYPES = ("P+", "P-", "Q+", "Q-")
