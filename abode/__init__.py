"""abode: location-based property price analytics on Spark.

Given property sales, a postcode directory, map features, street centre lines
and a feed of valuation requests, abode selects comparable sales by place, date
and property type, counts nearby points of interest with a distributed spatial
join, fits and validates one ridge regression per request, and returns a price
estimate with a reliability flag, all as DataFrame operations.
"""
