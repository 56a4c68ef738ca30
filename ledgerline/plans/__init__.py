"""Named jobs: each reads the stored tables of a data folder, runs the work on Spark and returns a DataFrame.

Every job takes ``(spark, data_dir)`` (plus keyword parameters with the
defaults a scheduled run uses). Jobs that change state write their outputs
below the shared checkpoint folder of the cluster and return them read back.
"""
