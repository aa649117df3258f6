"""End-to-end jobs over a folder of tables, one function per job.

Every function takes ``(spark, tables_dir)``, reads the tables it needs by
name from that folder and returns the job's result as a DataFrame.  Jobs
that also write outputs take an ``out_dir``.
"""
