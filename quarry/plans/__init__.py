"""Ready-made jobs over the project's tables.

Each module offers DataFrame-level functions (inputs in, result out) and, for
every job, a function of ``(spark, root)`` that reads the tables under
``root`` and returns the result.  Jobs that write tables put them in a fresh
folder under the session's output folder (see ``quarry.session``).
"""
