"""Jobs: each reads the warehouse tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base, **parameters)``; parameters default to the
values a daily run uses.  Writers for the jobs that store their result live
beside them and take an output folder.
"""
