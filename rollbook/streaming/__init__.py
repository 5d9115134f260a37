"""Structured Streaming jobs that update extracts, tables and reports as files arrive.

Each job stores its outputs and checkpoint in one directory. A new job instance on that directory resumes from there:

    records_df = runner.read_file_stream(spark, "inbox", STUDENT_RECORDS_SCHEMA)
    TopPerformersJob(spark, "out").start(records_df, every="1 minute")
    TopPerformersJob(spark, "out").read().show()

Without `every`, `start` processes the available files and stops. `read` can be called while a job is running.
"""
