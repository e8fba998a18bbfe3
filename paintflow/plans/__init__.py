"""Named queries over a directory of source tables, each a function of (spark, data_dir).

Plans that run a job write to a new store under ``spark.checkpoint.dir``, so they are safe to use
for trial runs. To keep the results, call the job directly with your own store.
"""
