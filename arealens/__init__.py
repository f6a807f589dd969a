"""arealens: profile and segment postal areas with Spark DataFrames.

The library cleans rent sheets, district-to-postcode bridges and stored postcode
directory pages, finds the points of interest (POIs) near each area, ranks each
area's venue-category mix, groups similar areas with k-means and reports rent,
venue counts and map-ready features per group.  Every step is a function from
DataFrames to DataFrames, so steps chain with ``DataFrame.transform`` and the
whole plan is left to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
