"""Table operators: ``DataFrame -> DataFrame`` functions built on Spark's
own joins, aggregates and windows."""
