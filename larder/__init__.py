"""larder: a Spark-native retail warehouse.

Raw, repeatedly delivered sales, customer, product, store and stock feeds are
turned into cleansed silver views and a date-partitioned star schema (four
dimensions, three facts), with reports, data-quality checks, personal-data
governance and streaming ingestion of point-of-sale messages.

Layout:
    functions/   Column expressions (text cleaning, exact money maths, dates,
                 surrogate keys, business rules).
    operators/   Generic DataFrame -> DataFrame building blocks.
    sources/     Feed readers, bronze loading and table publishing.
    plans/       The retail models, reports and checks, plus one runnable job
                 per published query.
    streaming/   Structured Streaming jobs over the point-of-sale message log.
"""

from larder.config import RunContext, build_session

__all__ = ["RunContext", "build_session"]
