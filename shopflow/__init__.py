"""shopflow: a layered e-commerce warehouse built on PySpark.

Raw app logs and database change feeds move through four layers:

* ODS  - raw topics: log lines and normalised change envelopes;
* DWD  - cleaned detail facts: start, page and display logs, routed fact payloads;
* DIM  - dimension tables upserted column by column from routed changes;
* DWM  - derived facts: daily unique visits, bounces, order and payment wide rows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark column
expressions, joins, aggregates and windows, so the same code plans well in batch and,
where the operator is stateless, in Structured Streaming.
"""

__version__ = "0.1.0"
