"""The analytical queries over the message log, members and stop words.

Each module holds ``DataFrame -> DataFrame`` functions that work on any
source (batch table, stream micro-batch, stored count table), plus ``run_*``
functions of ``(spark, data_dir)`` that read the tables of a data folder and
return the query's result without collecting it.
"""
