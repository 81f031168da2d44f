"""The shop's jobs: operators bound to the customer and order feeds.

``retail`` builds the Bronze, Silver and Gold tables as DataFrames;
the other modules are the runnable jobs, each a function of
``(spark, root)`` where ``root`` holds the landing tables.
"""
