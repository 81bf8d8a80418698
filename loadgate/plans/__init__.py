"""Reports and jobs over a data folder.

``reports`` holds one function per report, each taking ``(spark, base_dir)``
and returning a lazy DataFrame; ``jobs`` runs the end-to-end pipelines that
read inputs and write their outputs.
"""
