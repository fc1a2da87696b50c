"""cartwheel: e-commerce analytics on Spark DataFrames and Structured Streaming.

Batch jobs turn raw shop exports (catalogue, shoppers, JSON baskets, click log)
into revenue rankings, funnels, cohorts and data-quality reports. Stream jobs
read click messages from a topic, derive event time, score each message and
append the result to a checkpointed Parquet log.

Subpackages:
    functions  Column expressions: basket and payload parsing, lenient casts, times.
    sources    Table and topic readers and writers (CSV, Parquet, Kafka, folder topics).
    operators  DataFrame -> DataFrame building blocks, one module per subject.
    streaming  Structured Streaming jobs with checkpointed progress and state.
    plans      Ready-made jobs that read a folder of shop tables and return a result.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
