"""Spark jobs for field-trial reporting: benchmarks, treatment comparisons, page facts, prompts,
distributed model batches and report synthesis, for every trial at once.

Start with :mod:`trialscope.jobs` (one function per job) or the operators in
:mod:`trialscope.operators`, which take and return DataFrames.
"""
