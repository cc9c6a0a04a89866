"""Property-listing pipeline on Spark.

Fetched listing pages become listing records and JSON messages (the producer side); the message
log becomes a cleaned table holding the latest record of each listing (the consumer side). The
same DataFrame operators serve batch jobs and Structured Streaming.
"""
