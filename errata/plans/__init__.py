"""Jobs of ``(spark, data_dir)`` over the stored tables, each returning its result table.

``training`` (the build from the call log and its reports), ``calllog``,
``audits``, ``web``, ``model_stages`` and ``files``; ``stages`` stores the
stage tables and ``sqltext`` holds the SQL fragments of the DuckDB statements.
"""
