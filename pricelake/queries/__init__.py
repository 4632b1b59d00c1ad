"""Expose every job and report as a function of ``(spark, folder)`` that returns a DataFrame.

``folder`` holds the input tables and is never written to. Jobs that write run against a scratch
store layered over those tables and return their output, so these functions can be used as a dry
run. For persistent output, use ``pricelake.plans``, ``pricelake.streaming`` or the
command line.
"""
