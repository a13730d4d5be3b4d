"""shoplake: a Spark-native lakehouse for web-shop behaviour events.

Raw collection requests are judged against a four-string event contract and
landed as raw objects (bronze); raw objects are cleaned into a typed,
deduplicated event table (silver); silver is summarised per user and event
type (gold) and published to SQL readers.  Around that core sit data-quality,
activity, funnel, sequence, graph and model jobs over silver, plus Structured
Streaming variants of the incremental jobs.

Everything is expressed with Spark's DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["schema", "session"]
