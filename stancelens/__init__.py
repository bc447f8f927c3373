"""stancelens: Spark analytics for stance-labelled climate posts.

The library loads labelled messages and hydrated post documents, joins and
enriches them, cleans and tokenises message text, and produces class counts,
hashtag and word rankings, time series, graph and data-quality reports.
Every operator is a lazy DataFrame -> DataFrame (or Column -> Column)
function. Only bounded values reach the driver: the size-checked stop
list and single numbers that steer iterative jobs.
"""

__version__ = "0.1.0"
