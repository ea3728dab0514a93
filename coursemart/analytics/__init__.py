"""Read-only analyses of sales, students and the feeds.

`coursemart.analytics.reports` runs them on a directory of tables. The other modules take
DataFrames and use these parameter names:

``facts``         fact table rows, read from a table directory or a warehouse
``records``       all versions of the cleaned sales, as returned by `clean_sales`
``sales``         the latest record per sale
``observations``  all versions of the cleaned engagement, as returned by `get_valid_observations`
``engagement``    the latest observation per student and month, as returned by `get_latest_engagement`
"""
