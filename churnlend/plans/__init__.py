"""Named queries and jobs over a folder of the bank's tables.

``churnlend.plans.queries`` holds one function per query, each taking a Spark
session and the folder that holds the tables and returning a DataFrame.
``churnlend.plans.jobs`` holds the jobs that write snapshots, logs and
quarantines.
"""
