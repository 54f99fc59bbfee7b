"""DataFrame transformations shared by the batch jobs, streaming jobs and analytics.

Building a wide expression takes thousands of JVM calls, and a streaming query may need it for every
micro-batch. The functions that build these expressions are therefore memoized; data is never cached.
"""
