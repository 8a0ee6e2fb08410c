"""Jobs over a folder of raw tables. Every public function takes
``(spark, tables_dir)`` and returns a DataFrame; jobs that store tables write
them under :func:`meterflow.session.store_root` before returning."""
